"""A stored edge table that additions and removals are merged into."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    ntile,
    pmod,
    xxhash64,
    zeroifnull,
)

from linkcast.functions.events import (
    DAY_MICROS,
    from_micros,
    is_valid_change,
    to_micros,
)
from linkcast.functions.pairs import ENDPOINT_COLUMNS, has_both_endpoints
from linkcast.operators.frames import require_columns, union_by_name
from linkcast.operators.ordering import top_n_per_group
from linkcast.operators.skew import deduplicate_hot_rows
from linkcast.sources.scratch import materialize
from linkcast.stores.batch_table import BatchTable

_SCHEMA = (
    "src string, dst string, present boolean, relationship string,"
    " updated_at timestamp_ntz, event_id bigint"
)
_PERIODS_SCHEMA = "start bigint, end bigint, digest decimal(38)"
_EVENT_COLUMNS = ("event_id", *ENDPOINT_COLUMNS, "relationship", "kind", "event_time")


class EdgeTable:
    """The directed edges of a changing graph.

    Changes are last-write-wins per edge, by ``event_time`` and then ``event_id``. Removals are kept
    as tombstones, so the result does not depend on how events are batched, delayed or replayed. A
    merge writes only its own changes, never the whole table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(
            spark, folder, _SCHEMA, merge=_get_latest_versions, sort_by=ENDPOINT_COLUMNS
        )
        self._merged_periods = BatchTable(spark, f"{folder}/_periods", _PERIODS_SCHEMA)

    def start_from(self, edges: DataFrame) -> None:
        """Store the baseline edges as batch 0, unless that batch already exists."""
        require_columns(edges, "edges", *ENDPOINT_COLUMNS)
        if 0 not in self._table:
            self._table.append(_as_baseline_versions(edges), 0)

    def merge(self, events: DataFrame, batch_number: int | None = None) -> None:
        """Merge one batch of events, unless ``batch_number`` is already stored."""
        self._table.append(latest_changes(events), batch_number)

    def merge_by_period(
        self, events: DataFrame, days: int = 14, max_batches: int = 8
    ) -> None:
        """Merge a backlog of events in ``logged_at`` order, one batch per period of ``days`` days.

        Periods already merged with the same event checksum are skipped. If more than
        ``max_batches`` periods are pending, they are grouped into that many batches. A null
        ``logged_at`` is treated as the Unix epoch.
        """
        period_micros = days * DAY_MICROS
        logged_micros = zeroifnull(to_micros("logged_at"))
        periods = (
            events.groupBy(
                (logged_micros - pmod(logged_micros, period_micros)).alias("start")
            )
            .agg(F.sum(xxhash64(*_EVENT_COLUMNS).cast("decimal(38)")).alias("digest"))
            .withColumn("end", col("start") + period_micros)
        )
        pending = periods.join(
            self._merged_periods.read(), periods.columns, "left_anti"
        )
        batch_index_col = ntile(max_batches).over(Window.orderBy("start"))
        pending = materialize(pending.withColumn("turn", batch_index_col))
        bounds = pending.groupBy("turn").agg(
            F.min(from_micros("start")), F.max(from_micros("end"))
        )
        for batch_index, start, end in sorted(bounds.collect()):
            range_filter = f"logged_at >= TIMESTAMP_NTZ '{start}' AND logged_at < TIMESTAMP_NTZ '{end}'"
            null_clause = (
                " OR logged_at IS NULL" if start <= datetime(1970, 1, 1) < end else ""
            )
            self.merge(events.filter(range_filter + null_clause))
            self._merged_periods.append(pending.filter(col("turn") == batch_index))

    def edges(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return ``src, dst, relationship, updated_at`` of the edges now, or ``before`` a batch.

        ``narrow`` filters on ``src`` and ``dst`` before each edge's latest version is selected.
        """
        active_edges = self._table.read(before, narrow).filter("present")
        return active_edges.select(*ENDPOINT_COLUMNS, "relationship", "updated_at")


def latest_changes(events: DataFrame) -> DataFrame:
    """Return the latest change to each edge, with its ``present`` flag and ``updated_at`` time."""
    return _get_latest_versions(_changes(events))


def apply_changes(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Apply ``events`` to ``edges`` and return the resulting distinct ``src, dst`` pairs."""
    require_columns(edges, "edges", *ENDPOINT_COLUMNS)
    versions = union_by_name(
        edges.filter(has_both_endpoints()).select(*ENDPOINT_COLUMNS),
        latest_changes(events),
    )
    is_present = expr("coalesce(max(present), true) AS stays")
    return (
        versions.groupBy(*ENDPOINT_COLUMNS)
        .agg(is_present)
        .filter("stays")
        .select(*ENDPOINT_COLUMNS)
    )


def _changes(events: DataFrame) -> DataFrame:
    return events.filter(is_valid_change()).selectExpr(
        *ENDPOINT_COLUMNS,
        "kind = 'add' AS present",
        "relationship",
        "event_time AS updated_at",
        "event_id",
    )


def _as_baseline_versions(edges: DataFrame) -> DataFrame:
    endpoints = deduplicate_hot_rows(
        edges.filter(has_both_endpoints()).select(*ENDPOINT_COLUMNS)
    )
    # Range-partition on the table's sort key so that deduplication and sorting share one shuffle.
    distinct_edges = endpoints.repartitionByRange(*ENDPOINT_COLUMNS).distinct()
    return distinct_edges.selectExpr(
        *ENDPOINT_COLUMNS,
        "true AS present",
        "NULL AS relationship",
        "NULL AS updated_at",
        "NULL AS event_id",
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    newest_first = [desc_nulls_last("updated_at"), desc_nulls_last("event_id")]
    return top_n_per_group(
        versions, 1, newest_first, ENDPOINT_COLUMNS, name="age"
    ).drop("age")
