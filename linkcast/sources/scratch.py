"""Intermediate tables, stored in the shared folder set by ``spark.checkpoint.dir``.

Operators truncate lineage by writing a Parquet table there. The table survives executor loss and,
unlike an RDD checkpoint, gives the optimiser accurate size statistics, so Spark broadcasts it only
when it really is small. Each application writes to its own new subfolder, and the library never
deletes anything outside it.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from linkcast.settings import CHECKPOINT_DIR, shuffle_cleanup, sorted_table_codec
from linkcast.sources.folders import resolve_hadoop_path

_app_scratch_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temp_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def shared_scratch_folder(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path, cleaned up when the application or enclosing scratch block ends."""
    return (
        f"{_temp_folder.get() or _get_app_scratch_folder(spark)}/{name}-{uuid4().hex}"
    )


def materialize(
    df: DataFrame, reader: SparkSession | None = None, packed: bool = False
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    The result belongs to the ``reader`` session, which defaults to that of ``df``. Use ``packed``
    for large, sorted tables, which compress much better with a stronger codec.
    """
    spark = reader or df.sparkSession
    return _store(df, spark, scratch_path(spark, "rows"), packed)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete the intermediate tables that it created."""
    path = scratch_path(spark, "rows")
    with short_lived_scratch(spark):
        return _store(step(), spark, path)


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            fs, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so streaming jobs do not accumulate them."""
    folder = scratch_path(spark, "block")
    token = _temp_folder.set(folder)
    try:
        yield
    finally:
        _temp_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _store(
    df: DataFrame, reader: SparkSession, path: str, packed: bool = False
) -> DataFrame:
    # Without dictionary encoding, writes are faster and file size is closer to in-memory size.
    writer = df.write.option("parquet.enable.dictionary", False)
    if packed:
        writer = writer.option("compression", sorted_table_codec(reader))
    with shuffle_cleanup(df.sparkSession):
        writer.parquet(path)
    materialized_df = reader.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def _get_app_scratch_folder(spark: SparkSession) -> str:
    parent = shared_scratch_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _app_scratch_folders:
        folder = f"{parent.rstrip('/')}/linkcast-{uuid4().hex}"
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _app_scratch_folders[key] = folder
    return _app_scratch_folders[key]
