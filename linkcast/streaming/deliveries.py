"""Exactly-once processing of duplicate and late events, with bounded state.

The streaming state counts the deliveries of each event. The count is an aggregate, so duplicates
are combined map-side. A watermark on ``logged_at``, which all duplicates share, evicts the counts.
An event that arrives behind the watermark gets no count but is not dropped: it is anti-joined
against a table of previously seen ids, reading only the relevant weekly partitions.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from linkcast.functions.events import to_micros, week_start_day
from linkcast.operators.frames import union_by_name
from linkcast.sources.scratch import materialize
from linkcast.stores.daily_table import DailyTable, distinct_partition_days
from linkcast.streaming.job import StreamJob

_EVENT_KEY_COLUMNS = ("event_id", "_logged")


class ExactlyOnceEventJob(StreamJob):
    """A job that deduplicates events so that :meth:`store` receives each one exactly once.

    ``delay`` is the watermark delay that bounds the state. It affects cost but never results.
    """

    output_mode = "update"
    delay = "2 days"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = DailyTable(
            spark, f"{folder}/seen", "event_id bigint, arrival bigint"
        )

    @abstractmethod
    def select(self, events: DataFrame) -> DataFrame:
        """Select the events to process. The result must include ``event_id`` and ``logged_at``."""

    def transform(self, events: DataFrame) -> DataFrame:
        logged_ts = timestamp_micros(zeroifnull(to_micros("logged_at")))
        selected_df = self.select(events).withColumn("_logged", logged_ts)
        return with_delivery_counts(
            selected_df.withWatermark("_logged", self.delay), *_EVENT_KEY_COLUMNS
        )

    def receive(self, batch_df: DataFrame, batch_id: int) -> None:
        payload = struct(*batch_df.drop(*_EVENT_KEY_COLUMNS, "_deliveries").columns)
        events = materialize(
            batch_df.groupBy(*_EVENT_KEY_COLUMNS)
            .agg(
                is_first_seen(),
                first(when(is_delivery(), payload), True).alias("content"),
            )
            .select(
                "event_id",
                "is_first",
                "content",
                week_start_day("unix_micros(_logged)").alias("day"),
            )
        )
        new_df = events.filter("is_first")
        late_df = events.filter("is_first IS NULL")
        if late_weeks := distinct_partition_days(late_df):
            seen_df = self._seen.read(late_weeks).filter(col("arrival") < batch_id)
            new_df = new_df.unionByName(
                materialize(late_df.join(seen_df, "event_id", "left_anti"))
            )
        if self._seen.append(
            new_df.selectExpr("event_id", f"{batch_id}L AS arrival", "day"), batch_id
        ):
            self.store(new_df.select("event_id", "content.*"), batch_id)


def with_delivery_counts(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Union the stream with one row per key that holds the key's cumulative delivery count."""
    return union_by_name(
        stream, stream.groupBy(*key_columns).agg(count("*").alias("_deliveries"))
    )


def is_delivery() -> Column:
    """Return true for input rows of :func:`with_delivery_counts` and false for its count rows."""
    return col("_deliveries").isNull()


def is_first_seen() -> Column:
    """Return whether all of a key's deliveries are in this micro-batch; null if evicted from state."""
    return (F.max("_deliveries") == count_if(is_delivery())).alias("is_first")
