"""The undirected links of a changing graph, stored so that merges shuffle only the changes."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from linkcast.functions.events import is_valid_change
from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    has_both_endpoints,
    canonical_pair,
)
from linkcast.operators.frames import require_columns, union_by_name, total
from linkcast.operators.neighborhoods import undirected_links
from linkcast.operators.passes import task_count
from linkcast.operators.skew import (
    split_by_hot_keys,
    make_approx_id_filter,
    deduplicate_hot_rows,
)
from linkcast.sources.folders import list_folder
from linkcast.stores.batch_table import BatchTable
from linkcast.stores.bucketed_table import BucketedTable

# Forward edges go from the smaller id to the larger one. A self-loop matches both directions.
_DIRECTION_CONDITIONS = {"forward": "src <= dst", "backward": "src >= dst"}
_CHANGE_TYPE = "struct<event_time: timestamp_ntz, event_id: bigint, present: boolean>"
_SCHEMA = f"src string, dst string, forward {_CHANGE_TYPE}, backward {_CHANGE_TYPE}, sign bigint"
_FIRST_MARKER_PREFIX = "first-in-"


class LinkTable:
    """The vertex pairs that have an edge in either direction.

    Changes are last-write-wins per edge, by ``event_time`` and then ``event_id``, regardless of how
    events are batched, delayed or replayed. The baseline links are bucketed and never rewritten.
    For each affected pair, a batch stores the latest change in each direction and a ``sign``: 1 if
    the link was created, -1 if it was removed, and 0 otherwise.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._changes = BatchTable(
            spark, f"{folder}/changes", _SCHEMA, merge=_merge_changes
        )

    def is_started(self) -> bool:
        """Return whether the baseline links have been stored."""
        return bool(self._stored_layouts())

    def start_from(self, edges: DataFrame) -> None:
        """Store the baseline links derived from ``edges``, unless a baseline already exists."""
        require_columns(edges, "edges", *ENDPOINT_COLUMNS)
        if self.is_started():
            return
        endpoints = edges.filter(has_both_endpoints()).select(
            *(col(column).cast("string") for column in ENDPOINT_COLUMNS)
        )
        # Partition by the bucket key so that the aggregation and the write share one shuffle.
        # Spark only reuses the partitioning if there are at least two buckets.
        table = self._layout(max(2, task_count(self.spark, edges.count())))
        pair_key = least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS)
        links = undirected_links(
            deduplicate_hot_rows(endpoints).repartition(table.buckets, *pair_key)
        )
        table.publish(
            links.selectExpr(
                *ENDPOINT_COLUMNS,
                *(
                    f"{direction} > 0 AS {direction}"
                    for direction in _DIRECTION_CONDITIONS
                ),
            )
        )

    def first_links(self) -> DataFrame:
        """Return ``src, dst`` of the links stored by :meth:`start_from`, smaller id first."""
        return self._first.scan(self.spark).select(*ENDPOINT_COLUMNS)

    def merge(self, events: DataFrame, batch_number: int) -> None:
        """Merge a materialized table of events, unless ``batch_number`` is already stored."""
        if batch_number in self._changes:
            return
        new_changes = _events_to_changes(events)
        src_filter = make_approx_id_filter(new_changes.selectExpr("src AS id"), "src")
        non_hot_changes, hot_changes = split_by_hot_keys(new_changes, *ENDPOINT_COLUMNS)
        stored_changes = self._changes.read(batch_number, src_filter).withColumn(
            "known", lit(True)
        )
        affected_pairs = (
            union_by_name(non_hot_changes, _merge_changes(hot_changes), stored_changes)
            .repartition(self._first.buckets, *ENDPOINT_COLUMNS)
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(
                *(
                    F.max(direction).alias(direction)
                    for direction in _DIRECTION_CONDITIONS
                ),
                *(
                    expr(
                        f"max(IF(known, {direction}.present, NULL)) AS old_{direction}"
                    )
                    for direction in _DIRECTION_CONDITIONS
                ),
                expr("bool_or(known IS NULL) AS is_touched"),
            )
            .filter("is_touched")
        )
        baseline = src_filter(self._in_buckets).toDF(
            *ENDPOINT_COLUMNS,
            *(f"first_{direction}" for direction in _DIRECTION_CONDITIONS),
        )
        was_linked = " OR ".join(
            f"coalesce(old_{direction}, first_{direction}, false)"
            for direction in _DIRECTION_CONDITIONS
        )
        is_linked = " OR ".join(
            f"coalesce({direction}.present, first_{direction}, false)"
            for direction in _DIRECTION_CONDITIONS
        )
        pairs = affected_pairs.join(
            baseline.hint("merge"), list(ENDPOINT_COLUMNS), "left"
        )
        signed_changes = pairs.selectExpr(
            *ENDPOINT_COLUMNS,
            *_DIRECTION_CONDITIONS,
            f"bigint({is_linked}) - bigint({was_linked}) AS sign",
        )
        self._changes.append(signed_changes, batch_number)

    def flips(self, batch_number: int) -> DataFrame:
        """Return ``id, nbr, sign`` in both directions for links a batch added (1) or removed (-1)."""
        return _union_both_directions(
            self._changes.batch(batch_number).filter("sign != 0")
        )

    def signed_adjacency(self, before: int) -> DataFrame:
        """Return ``id, nbr, sign``. A pair's signs sum to 1 if it is linked ``before`` a batch."""
        link_deltas = (
            self._changes.unmerged(before)
            .filter("sign != 0")
            .select(*ENDPOINT_COLUMNS, "sign")
        )
        return _union_both_directions(
            union_by_name(self.first_links().selectExpr("*", "1L AS sign"), link_deltas)
        )

    @cached_property
    def _first(self) -> BucketedTable:
        (table,) = self._stored_layouts()
        return table

    @cached_property
    def _in_buckets(self) -> DataFrame:
        return self._first.read(self.spark)

    def _stored_layouts(self) -> list[BucketedTable]:
        names = [
            name
            for name in list_folder(self.spark, self._folder)
            if name.startswith(_FIRST_MARKER_PREFIX)
        ]
        return [
            self._layout(int(name.removeprefix(_FIRST_MARKER_PREFIX))) for name in names
        ]

    def _layout(self, buckets: int) -> BucketedTable:
        return BucketedTable(
            f"{self._folder}/{_FIRST_MARKER_PREFIX}{buckets}", ENDPOINT_COLUMNS, buckets
        )


def _events_to_changes(events: DataFrame) -> DataFrame:
    change_expr = f"CAST(struct(event_time, event_id, kind = 'add') AS {_CHANGE_TYPE})"
    direction_columns = (
        expr(f"IF({condition}, {change_expr}, NULL) AS {direction}")
        for direction, condition in _DIRECTION_CONDITIONS.items()
    )
    changes = events.filter(is_valid_change()).withColumns(
        {column: col(column).cast("string") for column in ENDPOINT_COLUMNS}
    )
    return changes.select(*canonical_pair(), *direction_columns, expr("0L AS sign"))


def _merge_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*ENDPOINT_COLUMNS).agg(
        *(F.max(direction).alias(direction) for direction in _DIRECTION_CONDITIONS),
        total("sign"),
    )


def _union_both_directions(links: DataFrame) -> DataFrame:
    """Emit both directions, using two scans instead of an explode so ``id`` filters push down."""
    return union_by_name(
        links.selectExpr("src AS id", "dst AS nbr", "sign"),
        links.filter("src != dst").selectExpr("dst AS id", "src AS nbr", "sign"),
    )
