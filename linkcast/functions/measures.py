"""Link prediction measures, defined as SQL formulas over sums that all scoring operators provide.

A formula may use ``src_k`` and ``dst_k``, the neighbour counts of the pair's endpoints, and the
sums named in :data:`NEIGHBOR_WEIGHTS`, which are 0 for a pair with no common neighbours.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rint, when

# Contribution of one common neighbour to each sum, given its own degree and neighbour count.
NEIGHBOR_WEIGHTS = {
    "cn": "1L",
    "degree_sum": "degree",
    "resource_allocation": "1D / neighbor_count",
    "adamic_adar": "IF(neighbor_count > 1, 1D / ln(neighbor_count), 0D)",
}
_FRACTIONAL_SUMS = {"resource_allocation", "adamic_adar"}


@dataclass(frozen=True)
class Measure:
    """A named score formula. ``grows`` is True if adding a common neighbour never lowers it."""

    name: str
    formula: str
    grows: bool = True

    @property
    def inputs(self) -> set[str]:
        """The identifiers referenced by the formula."""
        return set(re.findall(r"\w+", self.formula))

    @property
    def uses_sizes(self) -> bool:
        """Whether the score depends on the neighbour counts of the endpoints."""
        return bool(self.inputs & {"src_k", "dst_k"})

    def column(self) -> Column:
        """Return the score expression, aliased to the measure's name."""
        return expr(self.formula).alias(self.name)

    def comparable(self, score: Column | None = None) -> Column:
        """Return the sort key. Floating-point sums are rounded so summation order can't break ties."""
        score = col(self.name) if score is None else score
        return (
            round_to_nine_decimals(score) if self.inputs & _FRACTIONAL_SUMS else score
        )

    def comparable_sql(self, replacements: Mapping[str, str]) -> str:
        """Return the sort key as SQL, substituting ``replacements`` for the formula's inputs."""
        score = _substitute(self.formula, replacements)
        return (
            f"rint(({score}) * 1e9) / 1e9" if self.inputs & _FRACTIONAL_SUMS else score
        )


MEASURES = {
    measure.name: measure
    for measure in (
        # Pooled scores: aggregate over the common neighbours first, then transform the total.
        Measure("cn", "cn"),
        Measure("jc", "try_divide(cn, src_k + dst_k)"),
        Measure("degree_sum", "nullif(degree_sum, 0)"),
        Measure("ra", "try_divide(1D, degree_sum)", grows=False),
        Measure("adamic_adar_score", "try_divide(1D, log10(degree_sum))", grows=False),
        # Published measures: Liben-Nowell and Kleinberg (2007); Zhou, Lü and Zhang (2009).
        Measure("jaccard", "try_divide(cn, src_k + dst_k - cn)"),
        Measure("resource_allocation", "resource_allocation"),
        Measure("adamic_adar", "adamic_adar"),
        Measure("preferential_attachment", "src_k * dst_k"),
        Measure("salton", "try_divide(cn, sqrt(double(src_k) * dst_k))"),
        Measure("sorensen", "try_divide(2 * cn, src_k + dst_k)"),
        Measure("hub_promoted", "try_divide(cn, least(src_k, dst_k))"),
        Measure("hub_depressed", "try_divide(cn, greatest(src_k, dst_k))"),
        Measure("lhn", "try_divide(cn, double(src_k) * dst_k)"),
    )
}

POOLED_SCORES = ("cn", "jc", "ra", "adamic_adar_score")
PUBLISHED_SCORES = ("jaccard", "resource_allocation", "adamic_adar")
DEGREE_INDICES = (
    "preferential_attachment",
    "salton",
    "sorensen",
    "hub_promoted",
    "hub_depressed",
    "lhn",
)


def resolve_measure(measure: str | Measure) -> Measure:
    """Look up a measure by case-insensitive name. The output column keeps the caller's casing."""
    if isinstance(measure, Measure):
        return measure
    if measure.lower() not in MEASURES:
        raise ValueError(
            f"unknown score {measure!r}; choose from {', '.join(MEASURES)}"
        )
    return replace(MEASURES[measure.lower()], name=measure)


def get_required_sums(measures: Iterable[Measure]) -> list[str]:
    """Return the names of the common-neighbour sums the measures need, always including ``cn``."""
    required = {"cn"}.union(*(measure.inputs for measure in measures))
    return [name for name in NEIGHBOR_WEIGHTS if name in required]


def neighbor_weights(sum_names: Iterable[str]) -> list[Column]:
    """Return a vertex's contribution to each sum, from its ``degree`` and ``neighbor_count``."""
    return [expr(NEIGHBOR_WEIGHTS[name]).alias(name) for name in sum_names]


def hub_weight_sql(sum_name: str, hub: str = "hub") -> str:
    """Build SQL for the contribution of the struct ``hub`` to a sum."""
    fields = {field: f"{hub}.{field}" for field in ("degree", "neighbor_count")}
    return _substitute(NEIGHBOR_WEIGHTS[sum_name], fields)


def hub_sum_sql(sum_name: str, hubs: str, via_ids: str) -> str:
    """Build SQL that sums the weights of the ``hubs`` whose ``via`` is in the array ``via_ids``."""
    if sum_name == "cn":
        return (
            f"IF(size({via_ids}) = 0, 0L, size(array_intersect({hubs}.via, {via_ids})))"
        )
    # Use exists because array_contains is many times slower inside a lambda.
    term = f"IF(exists({via_ids}, listed -> listed = hub.via), {hub_weight_sql(sum_name)}, 0)"
    zero = "0D" if sum_name in _FRACTIONAL_SUMS else "0L"
    return f"aggregate({hubs}, {zero}, (so_far, hub) -> so_far + {term})"


def case_by_measure_sql(cases: Mapping[str, str]) -> str:
    """Build a SQL ``CASE`` expression that branches on the ``measure`` column."""
    branches = " ".join(f"WHEN {key!r} THEN {sql}" for key, sql in cases.items())
    return f"CASE measure {branches} END"


def round_to_nine_decimals(score: Column) -> Column:
    """Round to nine decimal places, avoiding the decimal arithmetic that makes ``round`` slow."""
    return rint(score * 1e9) / 1e9


def contact_weight(count_col: str = "count") -> Column:
    """Parse an edge's count as its weight, defaulting to 1 unless it is one to nine ASCII digits."""
    count_str = col(count_col).cast("string")
    return when(count_str.rlike(r"\A[0-9]{1,9}\z"), count_str.cast("long")).otherwise(1)


def _substitute(formula: str, replacements: Mapping[str, str]) -> str:
    return re.sub(r"\w+", lambda match: replacements.get(match[0], match[0]), formula)
