"""Job discovery and metadata lookup."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from linkcast import plans

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return this package's jobs by name: public functions that take ``spark, data_dir`` first."""
    module_names = [module.name for module in pkgutil.iter_modules(plans.__path__)]
    modules = [
        import_module(f"{plans.__name__}.{name}")
        for name in module_names
        if name != "inputs"
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def parameters(job: Job) -> set[str]:
    """Return the job's parameter names, such as ``folder`` for its tables, checkpoint or model."""
    return set(inspect.signature(job).parameters)


def sql_definition(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or ``None`` if it has no exact expected result."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
