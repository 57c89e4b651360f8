"""Detect link bursts, such as bulk imports and mass following, which distort neighbour scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    make_interval,
    pmod,
    sequence,
    session_window,
    struct,
)

from linkcast.functions.events import (
    HOUR_MICROS,
    is_valid_addition,
    to_micros,
    week_start_day,
)
from linkcast.functions.pairs import has_distinct_endpoints
from linkcast.operators.frames import union_by_name, total
from linkcast.operators.skew import HotKeys, make_id_filter, broadcast_if_small
from linkcast.sources.scratch import materialize
from linkcast.stores.daily_table import DailyTable, distinct_partition_days
from linkcast.stores.revised_table import ChangelogTable
from linkcast.streaming.deliveries import ExactlyOnceEventJob

_BURST_SCHEMA = "id string, started_at timestamp_ntz, ended_at timestamp_ntz, additions bigint, targets bigint"


class LinkBursts(ExactlyOnceEventJob):
    """Find each vertex's sessions of link additions with at least ``min_targets`` distinct targets.

    A session ends after more than ``gap_hours`` of inactivity. Sessions are stored in a table
    rather than in watermarked state, so an arbitrarily late addition can extend or merge them. Each
    micro-batch merges its additions with the stored sessions of their vertices, and recounts
    targets only for the sessions that changed.

    Additions are pre-aggregated into tumbling windows (``cell``) as long as the gap. A session
    cannot be split within such a window, so this is safe, and even the most active vertex
    contributes few rows to sessionisation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_hours: int = 24,
        min_targets: int = 2,
    ):
        super().__init__(spark, folder)
        self._gap = gap_hours * HOUR_MICROS
        self._min_targets = min_targets
        self._targets = DailyTable(
            spark, f"{folder}/targets", "id string, cell bigint, dst string"
        )
        self._runs = ChangelogTable(
            spark, f"{folder}/runs", _BURST_SCHEMA, sort_by=["id"]
        )

    def select(self, events: DataFrame) -> DataFrame:
        additions = events.filter(is_valid_addition() & has_distinct_endpoints())
        return additions.selectExpr(
            "event_id", "logged_at", "src AS id", "dst", "event_time"
        )

    def store(self, df: DataFrame, batch_number: int) -> None:
        df = df.withColumn("cell", self._cell("event_time"))
        targets = df.select("id", "cell", "dst", week_start_day("cell").alias("day"))
        self._targets.append(targets.distinct(), batch_number)
        window_stats = df.groupBy("id", "cell").agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("additions"),
        )
        changed_sessions = materialize(
            self._sessions(
                window_stats, self._runs.read(batch_number, make_id_filter(df, "id"))
            )
        )
        self._runs.revise(
            changed_sessions.select(inline("absorbed")),
            self._with_targets(changed_sessions),
            batch_number,
        )

    def result(self) -> DataFrame:
        return self._runs.read().filter(col("targets") >= self._min_targets)

    def _cell(self, timestamp_col: str) -> Column:
        """Return the start of the timestamp's tumbling window, in microseconds."""
        return to_micros(timestamp_col) - pmod(to_micros(timestamp_col), self._gap)

    def _sessions(
        self, window_stats: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Return the sessions with new activity; ``absorbed`` lists the stored ones they replace."""
        timeout_micros = (
            to_micros("ended_at") - to_micros("started_at") + self._gap
        ).cast("decimal(19)")
        session = session_window(
            "started_at", make_interval(secs=timeout_micros / 1_000_000)
        )
        return (
            union_by_name(
                window_stats, stored_sessions.select("*", struct("*").alias("stored"))
            )
            .groupBy("id", session)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                total("additions"),
                collect_list("stored").alias("absorbed"),
                count("cell").alias("new_cells"),
            )
            .filter("new_cells > 0")
        )

    def _with_targets(self, sessions: DataFrame) -> DataFrame:
        window_starts = sequence(
            self._cell("started_at"), self._cell("ended_at"), lit(self._gap)
        )
        windows = sessions.select(
            "id", "started_at", explode(window_starts).alias("cell")
        )
        targets = self._targets.read(
            distinct_partition_days(windows.select(week_start_day("cell").alias("day")))
        )
        hot_keys = HotKeys.from_counts(
            sessions.groupBy("id").agg(total("additions")), "id", "additions"
        )
        target_counts = (
            hot_keys.lookup(targets, broadcast_if_small(windows), "id", "cell")
            .groupBy("id", "started_at")
            .agg(count_distinct("dst").alias("targets"))
        )
        return sessions.join(target_counts, ["id", "started_at"])
