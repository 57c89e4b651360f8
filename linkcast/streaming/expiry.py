"""Edge validity history in which edges expire after a TTL unless they are added again."""

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    timestamp_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linkcast.functions.events import (
    DAY_MICROS,
    HOUR_MICROS,
    from_micros,
    is_valid_change,
    to_micros,
)
from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.frames import union_by_name
from linkcast.operators.periods import expire_periods, validity_periods
from linkcast.operators.skew import make_id_filter, fits_broadcast
from linkcast.settings import shuffle_partitions
from linkcast.sources.scratch import materialize
from linkcast.stores.batch_table import BatchTable
from linkcast.stores.revised_table import ChangelogTable
from linkcast.streaming.job import StreamJob

_MAX_PANDAS_TIMESTAMP = 9 * 10**15
_CHANGE_SCHEMA = (
    "event_id bigint, src string, dst string, adds boolean, event_time timestamp_ntz"
)
_PERIOD_SCHEMA = (
    "opened_by bigint, src string, dst string, valid_from timestamp_ntz, valid_to timestamp_ntz,"
    " status string, additions bigint, expires_at timestamp_ntz"
)


class LinkExpiry(StreamJob):
    """Maintains the :func:`validity_periods` of all edges as of the feed's latest change.

    Each micro-batch logs its changes and recomputes periods only for the affected edges, so even
    arbitrarily late changes correct the ``periods`` table. An edge with no further events is expired
    by a timer in the streaming state, which survives restarts. Only additions within the last
    ``lifetime_hours`` have a timer. Each day's timers are hashed evenly into a few state entries, so
    Python is invoked once per entry rather than once per edge.
    """

    def __init__(self, spark: SparkSession, folder: str, lifetime_hours: int = 336):
        super().__init__(spark, folder)
        self._hours = lifetime_hours
        self._log = BatchTable(
            spark, f"{folder}/log", _CHANGE_SCHEMA, _distinct, sort_by=ENDPOINT_COLUMNS
        )
        self._clock = BatchTable(spark, f"{folder}/clock", "now bigint", _get_max_time)
        self.periods = ChangelogTable(
            spark, f"{folder}/periods", _PERIOD_SCHEMA, sort_by=ENDPOINT_COLUMNS
        )

    def transform(self, events: DataFrame) -> DataFrame:
        """Return all changes, plus a row with a null ``event_id`` for each edge whose timer fired."""
        changes = events.where(is_valid_change()).selectExpr(
            "event_id", *ENDPOINT_COLUMNS, "kind = 'add' AS adds", "event_time"
        )
        # The watermark lags the latest expiry time by one lifetime, so it tracks the feed's event
        # time and drops only changes that had already expired on arrival.
        expiry_micros = to_micros("event_time") + self._hours * HOUR_MICROS
        expiry_ts = timestamp_micros(
            least(greatest(expiry_micros, lit(0)), lit(_MAX_PANDAS_TIMESTAMP))
        )
        bucket = pmod(
            F.hash("event_id", spark_partition_id()), shuffle_partitions(self.spark)
        )
        fired_timers = (
            changes.withColumns(
                {"moment": expiry_ts, "due": expiry_micros, "bucket": bucket}
            )
            .withWatermark("moment", f"{self._hours} hours")
            .withColumn("day", expr(f"due DIV {DAY_MICROS}"))
            .groupBy("day", "bucket")
            .applyInPandasWithState(
                _make_timer_function(),
                "src string, dst string",
                "src array<string>, dst array<string>, due array<bigint>",
                self.output_mode,
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return union_by_name(changes, fired_timers)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.where("event_id IS NOT NULL")
        edges = materialize(
            batch_df.groupBy(struct(*ENDPOINT_COLUMNS).alias("id")).agg(
                count("event_id").alias("changes")
            )
        )
        changed_edges = edges.where("changes > 0")
        timed_out_edges = edges.where("changes = 0")
        old_df = new_df = self.periods.read(
            batch_id, _make_edge_filter(timed_out_edges)
        ).where("status = 'open'")
        if not changed_edges.isEmpty():
            self._log.append(_distinct(changes), batch_id)
            self._clock.append(
                _get_max_time(changes.select(to_micros("event_time").alias("now"))),
                batch_id,
            )
            changed_filter = _make_edge_filter(changed_edges)
            history = materialize(self._log.read(batch_id + 1, changed_filter))
            old_df = union_by_name(old_df, self.periods.read(batch_id, changed_filter))
            new_df = union_by_name(new_df, validity_periods(history, self._hours))
        self.periods.revise(old_df, self._as_of_now(new_df), batch_id)

    def result(self) -> DataFrame:
        """Return the periods with expiry reapplied.

        This is needed because timers have millisecond precision and fire one micro-batch late.
        """
        return self._as_of_now(self.periods.read()).drop("expires_at")

    def _as_of_now(self, periods: DataFrame) -> DataFrame:
        return expire_periods(
            periods, from_micros(f"{self._clock.read().first().now or 0}L")
        )


def _make_timer_function() -> Callable[..., Iterator[pd.DataFrame]]:
    """Build the state function as a closure, so executors can unpickle it without linkcast."""
    columns = [*ENDPOINT_COLUMNS, "due"]

    def process_timers(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        timers = pd.DataFrame(zip(*(state.getOption or ())), columns=columns).astype(
            {"due": int}
        )
        for batch in () if state.hasTimedOut else batches:
            timers = pd.concat([timers, batch.loc[batch["adds"], columns]])
            timers = timers.sort_values("due").drop_duplicates(columns[:2], keep="last")
        is_expired = timers["due"] // 1000 < state.getCurrentWatermarkMs()
        pending = timers[~is_expired]
        if len(pending):
            state.update(tuple(pending[name].tolist() for name in columns))
            state.setTimeoutTimestamp(max(int(pending["due"].min()) // 1000, 1))
        elif state.exists:
            state.remove()
        yield timers.loc[is_expired, columns[:2]]

    return process_timers


def _make_edge_filter(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows matching ``edges``. Small sets also push a ``src`` filter to the scan."""
    filters = [make_id_filter(edges, "edge")]
    if fits_broadcast(edges):
        filters.insert(0, make_id_filter(edges.selectExpr("id.src AS id"), "src"))

    def apply_filters(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("edge", struct(*ENDPOINT_COLUMNS))
        return reduce(DataFrame.transform, filters, keyed_df).drop("edge")

    return apply_filters


def _distinct(changes: DataFrame) -> DataFrame:
    return changes.distinct()


def _get_max_time(times: DataFrame) -> DataFrame:
    return times.agg(F.max("now").alias("now"))
