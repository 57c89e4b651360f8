"""Measure how much of a graph its change events affect, and so how fast stored scores go stale."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, grouping_id

from linkcast.functions.pairs import ENDPOINT_COLUMNS, has_both_endpoints
from linkcast.operators.frames import require_columns


def churn_cube(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return exact ``events``, ``edges`` and ``vertices`` counts for every subset of dimensions.

    Events are deduplicated by ``event_id`` and must have both endpoints. A rolled-up dimension
    appears as null. ``totalled`` is the grouping id that distinguishes this from a real null, with
    one bit per dimension and the first dimension in the most significant bit.

    Distinct counts are not additive, so each edge and vertex is rolled up through all grouping
    sets in one pass and then counted. Every step starts with a partial aggregation, so no single
    task receives all events of a hub vertex or all members of a rolled-up group.
    """
    require_columns(events, "events", "event_id", *ENDPOINT_COLUMNS, *dimensions)
    distinct_events = (
        events.filter(has_both_endpoints())
        .select("event_id", *ENDPOINT_COLUMNS, *dimensions)
        .distinct()
    )
    # Encode an edge as (src, dst) and a vertex as (id, null).
    entities_sql = "stack(3, src, dst, 1L, src, NULL, 0L, dst, NULL, 0L) AS (_one, _other, _events)"
    entity_cols = ["_one", "_other"]
    event_count = F.sum("_events").alias("_events")
    subset_sizes = range(len(dimensions) + 1)
    grouping_sets = [
        [*entity_cols, *subset]
        for size in subset_sizes
        for subset in combinations(dimensions, size)
    ]
    return (
        distinct_events.select(*dimensions, expr(entities_sql))
        .groupBy(*entity_cols, *dimensions)
        .agg(event_count)
        .groupingSets(grouping_sets, *entity_cols, *dimensions)
        .agg(event_count, grouping_id().cast("int").alias("totalled"))
        .groupBy("totalled", *dimensions)
        .agg(
            F.sum("_events").alias("events"),
            count("_other").alias("edges"),
            count_if(col("_other").isNull()).alias("vertices"),
        )
    )
