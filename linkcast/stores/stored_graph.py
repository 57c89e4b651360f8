"""A graph stored as bucketed tables, so that scoring pairs against it never reshuffles it.

Its three tables are bucketed and sorted by the join keys used in scoring: ``vertices`` by id,
``links`` by both endpoints, and ``adjacency`` by id and *slice*. A slice is a bounded subset of a
vertex's neighbours, which spreads a high-degree vertex across the buckets. The pairs are
repartitioned to match the buckets, and only the matching graph rows are shuffled afterwards.

A graph updated from the event feed has a fourth table, ``change_times``, which records when each
edge was last added or removed. It prevents a late event from overwriting a newer one.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, sequence, struct

from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.frames import require_columns, union_by_name, total
from linkcast.operators.neighborhoods import (
    SLICE_KEY,
    Neighborhoods,
    to_adjacency,
    compute_degrees,
    slice_count,
    with_slice,
)
from linkcast.operators.skew import HotKeys, Split, fits_broadcast, salted_join
from linkcast.settings import shuffle_partitions, slice_rows
from linkcast.sources.folders import exists, publish_missing
from linkcast.sources.scratch import materialize
from linkcast.stores.bucketed_table import BucketedTable
from linkcast.stores.edges import latest_changes

_CHANGE_TIMES_TABLE = "change_times"
# The bucket key of each table, in write order.
_TABLE_KEYS = {
    _CHANGE_TIMES_TABLE: ENDPOINT_COLUMNS,
    "links": ENDPOINT_COLUMNS,
    "adjacency": SLICE_KEY,
    "vertices": ("id",),
}
_COUNTS = {
    "links": ("forward", "backward"),
    "vertices": ("degree", "neighbor_count"),
    "adjacency": ("outgoing", "incoming"),
}


class StoredGraph(Neighborhoods):
    """The graph stored in ``folder``, usable by any operator that takes :class:`Neighborhoods`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._buckets, self._slice_rows, tables = _layout(spark, folder)
        table_names = (
            _TABLE_KEYS if exists(spark, tables[_CHANGE_TIMES_TABLE].path) else _COUNTS
        )
        self._use({name: tables[name].read(spark) for name in table_names})

    @staticmethod
    def is_finished(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` holds a complete graph rather than a partial write."""
        return all(exists(spark, f"{folder}/{name}") for name in _COUNTS)

    @classmethod
    def save(
        cls, graph: Neighborhoods, folder: str, source: str, buckets: int | None = None
    ) -> StoredGraph:
        """Store ``graph`` as bucketed tables. ``buckets`` sets the number of scoring tasks.

        ``source`` identifies the input. Saving again with the same ``source`` resumes an interrupted
        write with its original layout, and does not evaluate ``graph`` if no table is missing.
        """

        def build_table(name: str, slice_size: int) -> DataFrame:
            if name == "links":
                return graph.links_once()
            *_, stored_tables = _layout(graph.spark, folder)
            if name == "vertices":
                # Sorted buckets keep a vertex's rows together, so they aggregate before the shuffle.
                return compute_degrees(stored_tables["adjacency"].scan(graph.spark))
            links = stored_tables["links"].scan(graph.spark)
            high_degree_vertices = _find_high_degree_vertices(
                to_adjacency(links), 2 * links.count(), slice_size
            )
            hot_keys = HotKeys.from_counts(high_degree_vertices, "id", "neighbor_count")
            return with_slice(
                to_adjacency(links), high_degree_vertices, hot_keys, slice_size
            )

        layout_params = buckets or shuffle_partitions(graph.spark), slice_rows(
            graph.spark
        )
        _write_graph_tables(
            graph.spark, folder, source, layout_params, _COUNTS, build_table
        )
        return cls(graph.spark, folder)

    def update(
        self, added: DataFrame, removed: DataFrame, folder: str, source: str
    ) -> StoredGraph:
        """Store the updated graph in a new folder, as :meth:`save` would. This graph stays usable.

        All copies of each ``removed`` edge are deleted, in that direction only, and then every
        ``added`` row is inserted. Removing an unknown edge is a no-op, and a vertex is dropped with
        its last edge.

        Changes are merged bucket by bucket. The only stored rows that are shuffled are the
        adjacency rows of vertices whose slice count changes.
        """
        require_columns(added, "added edges", *ENDPOINT_COLUMNS)
        require_columns(removed, "removed edges", *ENDPOINT_COLUMNS)
        edges = _build_edge_changes(added, removed)
        self._require_mergeable(edges)
        return self._next_version(folder, source, self._tables, self._merger(edges))

    def extend(self, edges: DataFrame, folder: str, source: str) -> StoredGraph:
        """Call :meth:`update` with additional ``edges`` and no removals."""
        return self.update(edges, edges.limit(0), folder, source)

    def follow(self, events: DataFrame, folder: str, source: str) -> StoredGraph:
        """Apply feed events like :meth:`update`, leaving each changed edge present once or deleted.

        Changes are last-write-wins by ``event_time`` and then ``event_id``, across all events
        applied to this graph and its earlier versions. The result therefore does not depend on how
        events are batched, delayed or replayed.
        """
        return self._next_version(folder, source, _TABLE_KEYS, self._follower(events))

    def after(self, events: DataFrame) -> StoredGraph:
        """Return the graph that :meth:`follow` would store, valid for this application only.

        Only the changes are written, and they are merged into each bucket on read. This suits a
        small number of events, or a point-in-time view of the graph.
        """
        build_table = self._follower(events)
        return _LazyTables(self, {name: build_table(name) for name in _TABLE_KEYS})

    @property
    def slice_size(self) -> int:
        return self._slice_rows

    def slices(self) -> DataFrame:
        return self._slices.select("id", "nbr", "slice")

    def links_for(self, vertices: DataFrame) -> DataFrame:
        return self.links

    def adjacency_for(self, vertices: DataFrame) -> DataFrame:
        return self._slices_of(vertices.distinct()).drop("slice")

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        on: Sequence[str],
        split: Split | None,
        how: str,
    ) -> DataFrame:
        """Join ``df`` to a bucketed ``table`` bucket by bucket, using a salted join for hot keys."""
        if split is None:
            return self._to_buckets(df, on).join(table, list(on), how)
        df, is_hot = materialize(df), split.ways > 1
        hot_joined = salted_join(
            df.filter(is_hot), materialize(table.filter(is_hot)), on, split, how
        )
        return self.join(df.filter(~is_hot), table, on, None, how).unionByName(
            hot_joined
        )

    def _to_buckets(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return df.repartition(self._buckets, *key).hint("merge")

    def _slices_of(self, vertices: DataFrame) -> DataFrame:
        slice_index = explode(sequence(lit(0), slice_count(self._slice_rows) - 1))
        requested_slices = vertices.select("id", slice_index.alias("slice"))
        join_key = list(_TABLE_KEYS["adjacency"])
        return self._slices.join(
            self._to_buckets(requested_slices, join_key), join_key, "left_semi"
        )

    def _use(self, tables: Mapping[str, DataFrame]) -> None:
        self._tables = tables
        self.links, self.vertices, self._slices = (tables[name] for name in _COUNTS)
        self.adjacency = self._slices.drop("slice")

    def _require_mergeable(self, edges: DataFrame) -> None:
        if self.links.columns != [*ENDPOINT_COLUMNS, *_COUNTS["links"]]:
            raise ValueError(
                "a graph whose links carry further values has to be saved anew"
            )
        input_type, stored_type = (
            df.schema["src"].dataType.simpleString() for df in (edges, self.links)
        )
        if input_type != stored_type:
            raise TypeError(
                f"ids must have one type, not {input_type} and {stored_type}"
            )

    def _next_version(
        self,
        folder: str,
        source: str,
        table_names: Collection[str],
        build_table: Callable[[str], DataFrame],
    ) -> StoredGraph:
        layout_params = self._buckets, self._slice_rows
        _write_graph_tables(
            self.spark,
            folder,
            source,
            layout_params,
            table_names,
            lambda name, _: build_table(name),
        )
        return StoredGraph(self.spark, folder)

    def _merger(self, edges: DataFrame) -> Callable[[str], DataFrame]:
        """Return a function that lazily merges :func:`_build_edge_changes` rows into a named table."""
        get_deltas = cache(lambda: self._changes(edges))

        def build_table(name: str) -> DataFrame:
            if name == _CHANGE_TIMES_TABLE:
                return self._tables[name]
            merged = self._combined(name, get_deltas()[name], _COUNTS[name], total)
            return merged.filter(f"{' + '.join(_COUNTS[name])} > 0")

        return build_table

    def _follower(self, events: DataFrame) -> Callable[[str], DataFrame]:
        """Like :meth:`_merger`, but applies only the events newer than their edge's last change."""
        change_version = struct("updated_at", "event_id").alias("changed")
        latest = latest_changes(events).select(
            *ENDPOINT_COLUMNS, "present", change_version
        )
        self._require_mergeable(latest)
        if _CHANGE_TIMES_TABLE in self._tables:
            stored_versions = self._tables[_CHANGE_TIMES_TABLE].toDF(
                *ENDPOINT_COLUMNS, "known"
            )
            latest = self.join(latest, stored_versions, ENDPOINT_COLUMNS, None, "left")
            latest = latest.filter("known IS NULL OR changed > known").drop("known")
        get_new_changes = cache(lambda: materialize(latest))
        get_merger = cache(
            lambda: self._merger(
                _build_edge_changes(
                    get_new_changes().filter("present"), get_new_changes()
                )
            )
        )

        def build_table(name: str) -> DataFrame:
            if name != _CHANGE_TIMES_TABLE:
                return get_merger()(name)
            if name not in self._tables:
                return (
                    get_new_changes()
                    .drop("present")
                    .repartition(self._buckets, *ENDPOINT_COLUMNS)
                )
            return self._combined(name, get_new_changes(), ["changed"], F.max)

        return build_table

    def _combined(
        self,
        name: str,
        updates: DataFrame,
        value_columns: Sequence[str],
        agg_func: Callable[[str], Column],
    ) -> DataFrame:
        """Merge ``updates`` into a table's buckets, aggregating ``value_columns`` per key."""
        columns = self._tables[name].columns
        key_columns = [column for column in columns if column not in value_columns]
        # A union loses its bucketing when a join pushes a null filter down onto the bucket columns.
        # Aliasing those columns prevents this.
        aliases = {column: f"own_{column}" for column in key_columns}
        stored, incoming = (
            df.select(columns).withColumnsRenamed(aliases)
            for df in (self._tables[name], updates)
        )
        unioned = stored.union(
            incoming.repartition(self._buckets, *map(aliases.get, _TABLE_KEYS[name]))
        )
        aggregated = unioned.groupBy(*aliases.values()).agg(
            *map(agg_func, value_columns)
        )
        return aggregated.toDF(*key_columns, *value_columns).select(columns)

    def _changes(self, edges: DataFrame) -> dict[str, DataFrame]:
        """Compute each table's signed count deltas. Resliced rows are retracted and reinserted."""
        change_graph = Neighborhoods(
            edges,
            forward_goes=expr("count_if(goes AND src <= dst)"),
            backward_goes=expr("count_if(goes AND src >= dst)"),
        )
        link_deltas = materialize(self._link_changes(change_graph.links_once()))
        adjacency_deltas = to_adjacency(link_deltas)
        vertex_deltas = adjacency_deltas.groupBy("id").agg(
            expr("sum(outgoing + incoming)"), F.sum("linked")
        )
        vertex_deltas = materialize(vertex_deltas.toDF("id", *_COUNTS["vertices"]))
        neighbor_counts = vertex_deltas.selectExpr("id", "neighbor_count AS gained")
        neighbor_counts = self.join(
            neighbor_counts, self.vertices, ["id"], None, "left"
        )
        neighbor_counts = materialize(
            neighbor_counts.selectExpr(
                "*", "zeroifnull(neighbor_count) + gained AS resized"
            )
        )

        slice_size = self._slice_rows
        vertices_to_reslice = neighbor_counts.filter(
            slice_count(slice_size) != slice_count(slice_size, "resized")
        )
        rows_to_reslice = materialize(self._slices_of(vertices_to_reslice))
        retractions = rows_to_reslice.withColumns(
            {name: -col(name) for name in _COUNTS["adjacency"]}
        )
        updates = union_by_name(
            adjacency_deltas.drop("linked"), rows_to_reslice.drop("slice")
        )
        new_counts = neighbor_counts.selectExpr("id", "resized AS neighbor_count")
        new_hot_keys = HotKeys.from_counts(new_counts, "id", "neighbor_count")
        updates = with_slice(updates, new_counts, self.hot | new_hot_keys, slice_size)
        return {
            "links": link_deltas,
            "vertices": vertex_deltas,
            "adjacency": union_by_name(retractions, updates),
        }

    def _link_changes(self, affected_links: DataFrame) -> DataFrame:
        """Compute each link's delta per direction; ``linked`` is 1 if created and -1 if removed."""
        stored = self.links.toDF(*ENDPOINT_COLUMNS, "forward_stored", "backward_stored")
        delta_exprs = (
            f"{direction} - {direction}_goes - IF({direction}_goes > 0, zeroifnull({direction}_stored), 0) AS {direction}"
            for direction in _COUNTS["links"]
        )
        linked_expr = "int(edges + forward + backward > 0) - int(edges > 0) AS linked"
        return (
            self.join(affected_links, stored, ENDPOINT_COLUMNS, None, "left")
            .selectExpr(
                *ENDPOINT_COLUMNS,
                *delta_exprs,
                "zeroifnull(forward_stored + backward_stored) AS edges",
            )
            .filter("forward != 0 OR backward != 0")
            .selectExpr(*ENDPOINT_COLUMNS, *_COUNTS["links"], linked_expr)
        )


class _LazyTables(StoredGraph):
    """A graph with the same layout as ``base`` whose tables are computed on read."""

    def __init__(self, base: StoredGraph, tables: Mapping[str, DataFrame]):
        self.spark = base.spark
        self._buckets = base._buckets
        self._slice_rows = base._slice_rows
        self._use(tables)


def _find_high_degree_vertices(
    adjacency: DataFrame, num_arcs: int, threshold: int
) -> DataFrame:
    """Return ``id, neighbor_count`` for the vertices with more than ``threshold`` neighbours.

    Arcs are first counted per hash bucket of vertices, averaging a third of the threshold each.
    Only the few buckets above the threshold can contain such a vertex, so only their vertices need
    to be counted individually.
    """
    hashed_ids = adjacency.selectExpr(
        "id", f"pmod(xxhash64(id), {3 * num_arcs // threshold + 1}) AS lot"
    )
    candidate_buckets = materialize(
        hashed_ids.groupBy("lot").count().filter(f"count > {threshold}").select("lot")
    )
    if fits_broadcast(candidate_buckets):
        hashed_ids = hashed_ids.join(broadcast(candidate_buckets), "lot", "left_semi")
    counts = hashed_ids.groupBy("id").count()
    return materialize(
        counts.filter(f"count > {threshold}").toDF("id", "neighbor_count")
    )


def _build_edge_changes(added: DataFrame, removed: DataFrame) -> DataFrame:
    return union_by_name(
        added.select(*ENDPOINT_COLUMNS),
        removed.selectExpr(*ENDPOINT_COLUMNS, "true AS goes"),
    )


def _write_graph_tables(
    spark: SparkSession,
    folder: str,
    source: str,
    layout_params: tuple[int, int],
    table_names: Collection[str],
    build_table: Callable[[str, int], DataFrame],
) -> None:
    """Write the layout metadata, then each missing table from ``build_table(name, slice_size)``."""
    layout = spark.range(1, numPartitions=1).select(*map(lit, layout_params))
    publish_missing(folder, source, layout=layout.toDF("buckets", "slice_rows"))
    _, slice_size, tables = _layout(spark, folder)
    for name, table in tables.items():
        if name in table_names and not exists(spark, table.path):
            table.publish(build_table(name, slice_size))


def _layout(
    spark: SparkSession, folder: str
) -> tuple[int, int, dict[str, BucketedTable]]:
    buckets, slice_size = spark.read.parquet(f"{folder}/layout").first()
    tables = {
        name: BucketedTable(f"{folder}/{name}", key, buckets)
        for name, key in _TABLE_KEYS.items()
    }
    return buckets, slice_size, tables
