"""Detection of edges that are reciprocated soon after they are added."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit

from linkcast.functions.events import (
    WEEK_MICROS,
    is_valid_addition,
    to_micros,
    week_start_day,
)
from linkcast.functions.pairs import ENDPOINT_COLUMNS, has_distinct_endpoints
from linkcast.operators.skew import HotKeys, make_id_filter, tiled_join
from linkcast.stores.batch_table import BatchTable
from linkcast.stores.daily_table import DailyTable
from linkcast.streaming.deliveries import ExactlyOnceEventJob

_WEEK_OFFSET_DAYS = (-7, 0, 7)


class ReciprocatedLinks(ExactlyOnceEventJob):
    """Finds every pair of additions in which the second reverses the first within a week.

    Additions are partitioned by the first day of their week. Each micro-batch is joined to the
    reverse edges in the same and adjacent weeks, so arbitrarily late events are still matched.
    The join key is edge and week; frequently added edges are split into tiles to handle skew.
    """

    _ADDITIONS = "event_id bigint, src string, dst string, at bigint, arrival bigint"
    _PAIRS = "first_event_id bigint, second_event_id bigint, src string, dst string, delay_micros bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._additions = DailyTable(spark, f"{folder}/additions", self._ADDITIONS)
        self._pairs = BatchTable(spark, f"{folder}/reciprocated", self._PAIRS)

    def select(self, events: DataFrame) -> DataFrame:
        additions = events.filter(is_valid_addition() & has_distinct_endpoints())
        return additions.select(
            "event_id",
            "logged_at",
            *ENDPOINT_COLUMNS,
            to_micros("event_time").alias("at"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "day": week_start_day("at"),
            "arrival": lit(batch_id).cast("long"),
        }
        weeks = self._additions.append(batch_df.withColumns(metadata_columns), batch_id)
        nearby_df = self._additions.read(
            week + offset for week in weeks for offset in _WEEK_OFFSET_DAYS
        )
        stored_df = make_id_filter(batch_df.selectExpr("dst AS id"), "src")(nearby_df)
        self._pairs.append(
            _find_new_reciprocal_pairs(batch_df, stored_df, batch_id), batch_id
        )

    def result(self) -> DataFrame:
        return self._pairs.read()


def _find_new_reciprocal_pairs(
    new_df: DataFrame, stored_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the pairs completed by ``new_df``. ``stored_df`` also covers the current batch."""
    weeks = array(*(week_start_day("at") + offset for offset in _WEEK_OFFSET_DAYS))
    forward_df = new_df.selectExpr("(src, dst) AS edge", "event_id", "at")
    reverse_df = stored_df.withColumn("week", week_start_day("at")).selectExpr(
        "(dst AS src, src AS dst) AS edge",
        "week",
        "event_id AS other_id",
        "at AS other_at",
        "arrival",
    )
    tiles = (
        HotKeys.of(forward_df, "edge").split("edge", by="event_id"),
        HotKeys.of(reverse_df, "edge").split("edge", by="other_id"),
    )
    return (
        tiled_join(
            forward_df.withColumn("week", explode(weeks)),
            reverse_df,
            ["edge", "week"],
            *tiles,
        )
        .withColumn(
            "leads", expr("at < other_at OR at = other_at AND event_id < other_id")
        )
        .filter(
            f"abs(other_at - at) <= {WEEK_MICROS} AND (leads OR arrival < {batch_id})"
        )
        .selectExpr(
            "IF(leads, event_id, other_id) AS first_event_id",
            "IF(leads, other_id, event_id) AS second_event_id",
            "IF(leads, edge.src, edge.dst) AS src",
            "IF(leads, edge.dst, edge.src) AS dst",
            "abs(other_at - at) AS delay_micros",
        )
    )
