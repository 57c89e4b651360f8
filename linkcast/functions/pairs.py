"""Column expressions over the endpoints, ``src`` and ``dst``, of an edge or a candidate pair."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr, greatest, least, struct

ENDPOINT_COLUMNS = ("src", "dst")


def has_both_endpoints() -> Column:
    """True where neither endpoint is null."""
    return expr("src IS NOT NULL AND dst IS NOT NULL")


def has_distinct_endpoints() -> Column:
    """True where the endpoints are two different, non-null ids."""
    return expr("src != dst")


def canonical_pair(left_col: str = "src", right_col: str = "dst") -> list[Column]:
    """Sort two non-null ids into ``src`` and ``dst``, so that a pair and its reverse are equal."""
    return [
        least(left_col, right_col).alias("src"),
        greatest(left_col, right_col).alias("dst"),
    ]


def explode_endpoints() -> Column:
    """Explode a pair into one ``id`` row per endpoint."""
    return explode(array(*ENDPOINT_COLUMNS)).alias("id")


def explode_both_directions() -> Column:
    """Explode a pair into two ``(id, nbr)`` rows, one per direction."""
    return expr(
        "inline(array(struct(src AS id, dst AS nbr), struct(dst AS id, src AS nbr)))"
    )


def scope_endpoints(*scope: str) -> list[Column]:
    """Wrap each endpoint in a struct of the ``scope`` columns and ``id``.

    This lets any operator process many separate graphs with overlapping ids as a single graph.
    """
    return [
        struct(*scope, col(endpoint).alias("id")).alias(endpoint)
        for endpoint in ENDPOINT_COLUMNS
    ]


def unscope_endpoints(*scope: str) -> list[Column]:
    """Unpack the structs from :func:`scope_endpoints` into ``scope`` columns and endpoint ids."""
    return [col(f"src.{name}") for name in scope] + [
        col(f"{e}.id").alias(e) for e in ENDPOINT_COLUMNS
    ]
