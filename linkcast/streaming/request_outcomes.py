"""Attribution of link additions to the vertex's recommendation requests in the prior 24 hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, expr, greatest, lag

from linkcast.functions.events import (
    DAY_MICROS,
    from_micros,
    is_valid_addition,
    to_micros,
)
from linkcast.functions.pairs import has_distinct_endpoints
from linkcast.operators.frames import union_by_name
from linkcast.operators.ordering import running_totals
from linkcast.operators.skew import make_id_filter
from linkcast.stores.batch_table import BatchTable
from linkcast.stores.daily_table import DailyTable
from linkcast.streaming.job import StreamJob


class RequestOutcomes(StreamJob):
    """Tracks each request's distinct ``new_links`` in the next 24 hours and ``first_link_at``.

    Both streams are written to one activity table, partitioned by day. Each micro-batch recomputes
    only the outcomes it can affect: those of its vertices, on the same and adjacent days.
    """

    _ACTIVITY = "id string, at bigint, request_id bigint, dst string"
    _OUTCOMES = "request_id bigint, new_links bigint, first_link_at timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._activity = DailyTable(spark, f"{folder}/activity", self._ACTIVITY)
        self._outcomes = BatchTable(
            spark, f"{folder}/outcomes", self._OUTCOMES, merge=_merge_outcomes
        )

    def transform(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        additions = events.filter(is_valid_addition() & has_distinct_endpoints())
        return union_by_name(
            requests.select("id", to_micros("requested_at").alias("at"), "request_id"),
            additions.select(
                col("src").alias("id"), to_micros("event_time").alias("at"), "dst"
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        epoch_day = expr(f"(at - pmod(at, {DAY_MICROS})) DIV {DAY_MICROS}")
        days = self._activity.append(batch_df.withColumn("day", epoch_day), batch_id)
        outcomes = batch_df.filter("request_id IS NOT NULL").selectExpr(
            "request_id", "0L AS new_links", "NULL AS first_link_at"
        )
        if days:
            nearby_df = self._activity.read(
                day + offset for day in days for offset in (-1, 0, 1)
            )
            outcomes = union_by_name(
                outcomes,
                _compute_request_outcomes(make_id_filter(batch_df, "id")(nearby_df)),
            )
        self._outcomes.append(outcomes, batch_id)

    def result(self) -> DataFrame:
        return self._outcomes.read()


def _compute_request_outcomes(activity: DataFrame) -> DataFrame:
    """Compute outcomes with at least one link, using a reverse-time sweep line per vertex.

    A join would pair every request of a hot vertex with every link it added that day. Instead, each
    ``dst`` defines disjoint intervals of request times that its links are attributed to, and each
    request counts the intervals that contain it.
    """
    daily_links = (
        activity.filter("dst IS NOT NULL")
        .groupBy("id", "dst", expr(f"at - pmod(at, {DAY_MICROS}) AS day"))
        .agg(F.min("at").alias("earliest"), F.max("at").alias("latest"))
    )
    previous_end = lag("latest").over(Window.partitionBy("id", "dst").orderBy("day"))
    intervals = daily_links.withColumn(
        "since", greatest(col("earliest") - DAY_MICROS, previous_end)
    )
    sweep_events = union_by_name(
        intervals.selectExpr("id", "stack(2, latest, 1L, since, -1L) AS (at, open)"),
        activity.selectExpr(
            "id", "at", "request_id", "IF(dst IS NULL, NULL, at) AS link_at"
        ),
    ).filter("at IS NOT NULL")
    sort_order = [desc("at"), asc_nulls_first("request_id")]
    return (
        running_totals(
            sweep_events, {"open": F.sum, "link_at": F.min}, sort_order, ["id"]
        )
        .filter("request_id IS NOT NULL AND running_open > 0")
        .select(
            "request_id",
            col("running_open").alias("new_links"),
            from_micros("running_link_at").alias("first_link_at"),
        )
    )


def _merge_outcomes(outcomes: DataFrame) -> DataFrame:
    """Merge outcomes per request. New events can only raise the count or make the first link earlier."""
    return outcomes.groupBy("request_id").agg(
        F.max("new_links").alias("new_links"),
        F.min("first_link_at").alias("first_link_at"),
    )
