"""Undirected view of an edge list, on which all neighbour-based scores are defined.

Neighbours are distinct and ignore direction, and a self-loop makes a vertex its own neighbour.
Degree counts edge endpoints instead: duplicate edges are included, and a self-loop counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    zeroifnull,
)

from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    explode_both_directions,
    has_both_endpoints,
    canonical_pair,
)
from linkcast.operators.frames import named, require_columns, union_by_name
from linkcast.operators.passes import aggregate_in_tasks, task_count
from linkcast.operators.skew import (
    HotKeys,
    Split,
    make_id_filter,
    split_by_hot_keys,
    broadcast_if_small,
    salted_distinct_join,
    salted_join,
    apply_bloom_filter,
)
from linkcast.settings import shuffle_partitions, slice_rows
from linkcast.sources.scratch import materialize

SLICE_KEY = ("id", "slice")

_SLICES_PER_TASK = 25


def undirected_links(
    edges: DataFrame, scope: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Aggregate edges into one row per linked pair, with ``src <= dst``.

    ``forward`` and ``backward`` count the edges in each direction; a self-loop counts in both.
    ``values`` are additional aggregates over the pair's edges.
    """
    require_columns(edges, "edges", *scope, *ENDPOINT_COLUMNS)
    return (
        edges.filter(has_both_endpoints())
        .groupBy(*scope, *canonical_pair())
        .agg(
            expr("count_if(src <= dst) AS forward"),
            expr("count_if(src >= dst) AS backward"),
            *named(values),
        )
    )


def orient_links(links: DataFrame, from_src_col: str) -> DataFrame:
    """Return ``id, nbr, outgoing, incoming``; ``id`` is ``src`` where ``from_src_col`` is true."""
    return links.selectExpr(
        f"IF({from_src_col}, src, dst) AS id",
        f"IF({from_src_col}, dst, src) AS nbr",
        f"IF({from_src_col}, forward, backward) AS outgoing",
        f"IF({from_src_col}, backward, forward) AS incoming",
        f"* EXCEPT (src, dst, forward, backward, {from_src_col})",
    )


def to_adjacency(links: DataFrame) -> DataFrame:
    """Apply :func:`orient_links` in both directions, emitting each self-loop only once."""
    directions_expr = (
        "explode(IF(src = dst, array(true), array(true, false))) AS _from_src"
    )
    return orient_links(links.selectExpr("*", directions_expr), "_from_src")


def compute_degrees(adjacency: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute ``id, degree, neighbor_count`` from the output of :func:`to_adjacency`."""
    return _aggregate_degrees(_edge_end_counts(adjacency, scope), scope)


def _edge_end_counts(adjacency: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return adjacency.select(*scope, "id", expr("outgoing + incoming AS _ends"))


def _aggregate_degrees(ends: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return ends.groupBy(*scope, "id").agg(
        expr("sum(_ends) AS degree"), expr("count(*) AS neighbor_count")
    )


def _reverse_adjacency(adjacency: DataFrame, mark: str) -> DataFrame:
    """Swap ``id`` and ``nbr``, so that the vertex attributes on each row describe ``nbr``."""
    return adjacency.selectExpr(
        "nbr AS id", "id AS nbr", "neighbor_count", "degree", f"{mark} AS mark"
    )


def neighbor_bit(seed: int = 0) -> Column:
    """Hash ``nbr`` to one of 64 Bloom filter bits. An unset bit proves it is not a neighbour."""
    return expr(f"shiftleft(1L, int(xxhash64({seed}, nbr) & 63))")


def with_slice(
    adjacency: DataFrame, vertices: DataFrame, hot: HotKeys, size: int
) -> DataFrame:
    """Add ``slice``, which hashes each vertex's neighbours into buckets of up to about ``size``."""
    large_vertices = vertices.select("id", slice_count(size).alias("slice")).filter(
        "slice > 1"
    )
    joined = hot.lookup(
        adjacency, broadcast_if_small(materialize(large_vertices)), "id", how="left"
    )
    return joined.withColumn("slice", zeroifnull(pmod(F.hash("nbr"), col("slice"))))


def slice_count(size: int, count_col: str = "neighbor_count") -> Column:
    """Return the slice count as a power of two, so a vertex is rehashed only when it doubles."""
    full_slices = f"({count_col} - 1) DIV {size}"
    return expr(f"IF({full_slices} = 0, 1, shiftleft(1, length(bin({full_slices}))))")


def canonical_pairs(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return distinct unordered pairs, with the smaller id as ``src``. Self-loops are kept."""
    return undirected_links(edges, scope).select(*scope, *ENDPOINT_COLUMNS)


def neighbors(edges: DataFrame, of: str | int | None = None) -> DataFrame:
    """Return ``id, nbr`` for every neighbour of every vertex, or only of the vertex ``of``."""
    if of is None:
        return to_adjacency(undirected_links(edges)).select("id", "nbr")
    incident_edges = edges.filter((col("src") == of) | (col("dst") == of))
    return neighbors(incident_edges).filter(col("id") == of)


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``id, degree, neighbor_count`` for every vertex that has an edge."""
    return compute_degrees(to_adjacency(undirected_links(edges)))


class Neighborhoods:
    """An edge list prepared for scoring. Build it once and reuse it across operators.

    Each table is computed lazily and materialized. ``link_values`` are aggregates over a link's
    edges, such as a weight, and become additional columns on the link.
    """

    def __init__(self, edges: DataFrame, **link_values: Column):
        self.spark = edges.sparkSession
        self._links = undirected_links(edges, **link_values)

    @cached_property
    def links(self) -> DataFrame:
        """See :func:`undirected_links`. A hub's links are spread across all partitions."""
        return materialize(self._links)

    @cached_property
    def adjacency(self) -> DataFrame:
        """See :func:`to_adjacency`."""
        return to_adjacency(self.links)

    @cached_property
    def vertices(self) -> DataFrame:
        """See :func:`degrees`."""
        return materialize(compute_degrees(self.adjacency))

    @cached_property
    def hot(self) -> HotKeys:
        """The hot keys: vertices with too many neighbours for one task."""
        return HotKeys.from_counts(self.vertices, "id", "neighbor_count")

    @cached_property
    def link_count(self) -> int:
        """The number of links."""
        return self.links.count()

    @cached_property
    def partitions(self) -> int:
        """The partition count for a pass over the graph, for stages that AQE cannot resize."""
        return self._partitions_for(self.link_count)

    def _partitions_for(self, num_links: int) -> int:
        target_partitions = num_links // (_SLICES_PER_TASK * slice_rows(self.spark)) + 1
        min_partitions = task_count(self.spark, num_links)
        return max(
            min_partitions, min(target_partitions, shuffle_partitions(self.spark))
        )

    @property
    def slice_size(self) -> int:
        """The maximum neighbour count of a vertex that fits in one slice; see :meth:`slices`."""
        return slice_rows(self.spark)

    def prepare(self) -> Neighborhoods:
        """Compute all tables eagerly, for example before a streaming query uses them."""
        _ = self.hot
        return self

    def adjacency_for(self, vertices: DataFrame) -> DataFrame:
        """Return at least the :attr:`adjacency` rows of ``vertices`` (``id, neighbor_count``)."""
        return self.adjacency

    def described_neighbors(self) -> DataFrame:
        """Return ``id, nbr`` with the ``neighbor_count``, ``degree`` and ``mark`` of ``nbr``.

        ``mark`` uniquely identifies a vertex: its id, or a compact surrogate key if available.
        """
        adjacency = self.adjacency.select("id", "nbr")
        split = self.hot.split("id", by="nbr")
        return _reverse_adjacency(
            salted_join(adjacency, self.vertices, ["id"], split), mark="id"
        )

    def links_once(self) -> DataFrame:
        """Return :attr:`links` for a single read, without triggering materialization."""
        return self.links if "links" in vars(self) else self._links

    def links_for(self, vertices: DataFrame) -> DataFrame:
        """Return at least the :attr:`links` incident to ``vertices``, possibly with duplicates."""
        return make_id_filter(materialize(vertices.select("id")), *ENDPOINT_COLUMNS)(
            self.links
        )

    def slices(self) -> DataFrame:
        """Return ``id, nbr, slice``, partitioned by vertex and slice; see :func:`with_slice`."""
        sliced = with_slice(
            self.adjacency.select("id", "nbr"), self.vertices, self.hot, self.slice_size
        )
        return sliced.repartition(
            max(self.partitions, shuffle_partitions(self.spark)), *SLICE_KEY
        )

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        on: Sequence[str],
        split: Split | None,
        how: str,
    ) -> DataFrame:
        """Join ``df`` to a ``table`` that has the same key as :attr:`vertices` or :attr:`links`."""
        return salted_join(df, table, on, split, how)

    def step(self, df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Expand each row to one per neighbour ``nbr`` of its ``id``. Expects few rows per id."""
        adjacency = self.adjacency.select("id", "nbr")
        return salted_join(
            adjacency, df, ["id"], self.hot.split("id", by="nbr"), tasks=num_tasks
        )

    def with_sizes(
        self, pairs: DataFrame, hot: HotKeys, how: str = "inner"
    ) -> DataFrame:
        """Add the endpoints' neighbour counts, ``src_k`` and ``dst_k``, given the pairs' hot keys.

        Pairs with an unknown endpoint are dropped, or get a count of 0 if ``how`` is ``"left"``.
        """
        for endpoint in ENDPOINT_COLUMNS:
            sizes = self.vertices.selectExpr(
                f"id AS {endpoint}", f"neighbor_count AS {endpoint}_k"
            )
            pairs = hot.lookup(pairs, sizes, endpoint, how=how, join=self.join)
        return pairs.fillna(0, ["src_k", "dst_k"])

    def unlinked(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct pairs (smaller id first) to those with no edge in either direction."""
        return pairs.join(self.links, list(ENDPOINT_COLUMNS), "left_anti")

    def with_linked(self, pairs: DataFrame) -> DataFrame:
        """Add ``linked`` to distinct pairs (smaller id first), true where an edge connects them."""
        links = self.links.selectExpr(*ENDPOINT_COLUMNS, "true AS linked")
        return pairs.join(links, list(ENDPOINT_COLUMNS), "left").fillna(
            False, ["linked"]
        )


class TableNeighborhoods(Neighborhoods):
    """Neighbourhoods of a stored edge table, whose row count is cheap and used to size tasks."""

    def __init__(self, edges: DataFrame):
        super().__init__(edges)
        self._table = edges
        self._edges = edges.filter(has_both_endpoints()).select(*ENDPOINT_COLUMNS)

    @cached_property
    def links(self) -> DataFrame:
        pair_key = [least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS)]
        num_rows = self._table.count()
        return materialize(
            aggregate_in_tasks(self._edges, pair_key, num_rows, undirected_links)
        )

    @cached_property
    def vertices(self) -> DataFrame:
        end_counts = _edge_end_counts(self.adjacency)
        return materialize(
            aggregate_in_tasks(
                end_counts, ["id"], 2 * self.link_count, _aggregate_degrees
            )
        )


class GatheredNeighborhoods(TableNeighborhoods):
    """Neighbourhoods optimized for operations on full adjacency lists.

    A single shuffle partitions the edges by vertex to deduplicate and count them. All tables derive
    from that result, so no join is needed to attach a vertex's counts to its links.
    """

    @cached_property
    def links(self) -> DataFrame:
        return self.adjacency.filter("id <= nbr").toDF(
            *ENDPOINT_COLUMNS, "forward", "backward"
        )

    @cached_property
    def adjacency(self) -> DataFrame:
        return self._gathered.select("id", "nbr", "outgoing", "incoming")

    @cached_property
    def vertices(self) -> DataFrame:
        unsliced = self._gathered.filter("leads AND NOT is_cut")
        return union_by_name(unsliced, self._cut_vertices).select(
            "id", "degree", "neighbor_count"
        )

    def described_neighbors(self) -> DataFrame:
        sliced = self._gathered.filter("is_cut").select("id", "nbr")
        sliced = sliced.join(broadcast(self._cut_vertices), "id")
        return _reverse_adjacency(
            union_by_name(self._gathered.filter("NOT is_cut"), sliced), mark="mark"
        )

    @cached_property
    def _cut_vertices(self) -> DataFrame:
        """Totals for vertices split into slices. These are the hot keys, so the table is small."""
        slices = self._gathered.filter("leads AND is_cut").groupBy("id")
        counts = (F.sum(name).alias(name) for name in ("degree", "neighbor_count"))
        return materialize(slices.agg(*counts, F.min("mark").alias("mark")))

    @cached_property
    def _gathered(self) -> DataFrame:
        """The adjacency with per-slice counts and ``mark``; ``leads`` flags one row per slice."""
        cold_edges, hot_edges = split_by_hot_keys(self._edges, *ENDPOINT_COLUMNS)
        edges = union_by_name(
            cold_edges.selectExpr("*", "1L AS count"),
            hot_edges.groupBy(*ENDPOINT_COLUMNS).count(),
        )
        half_edges = edges.selectExpr(
            "stack(2, src, dst, count, dst, src, -count) AS (id, nbr, flow)"
        )
        split = HotKeys.of(self._edges, *ENDPOINT_COLUMNS).split(
            "id", by="nbr"
        ) or Split.single(by="nbr")
        adjacency = (
            half_edges.withColumn("slice", split.salt())
            .repartition(self._partitions_for(2 * self._table.count()), *SLICE_KEY)
            .groupBy(*SLICE_KEY, "nbr")
            .agg(
                expr("sum(greatest(flow, 0)) AS outgoing"),
                expr("sum(greatest(-flow, 0)) AS incoming"),
            )
            .withColumns(
                {"place": monotonically_increasing_id(), "is_cut": split.ways > 1}
            )
        )
        slice_window = Window.partitionBy(*SLICE_KEY)
        with_counts = adjacency.select(
            "*",
            count("*").over(slice_window).alias("neighbor_count"),
            F.sum(expr("outgoing + incoming")).over(slice_window).alias("degree"),
            F.min("place").over(slice_window).alias("mark"),
        )
        result = with_counts.selectExpr(
            "* EXCEPT (slice, place)", "place = mark AS leads"
        )
        return materialize(result, packed=True)


class NearNeighborhoods(TableNeighborhoods):
    """Neighbourhoods for one or two hops from seed vertices, needing only the traversed edges."""

    @cached_property
    def hot(self) -> HotKeys:
        return HotKeys.of(self._edges, *ENDPOINT_COLUMNS)

    @cached_property
    def partitions(self) -> int:
        return self._partitions_for(self._table.count())

    def step(self, df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        adjacency = apply_bloom_filter(
            self._edges.select(explode_both_directions()), "id", df
        )
        split = self.hot.split("id", by="nbr")
        return salted_distinct_join(
            adjacency, df, ["id"], split, num_tasks or self.partitions
        )
