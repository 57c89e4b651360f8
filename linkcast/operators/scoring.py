"""Link prediction scores for a given table of vertex pairs.

Each distinct pair is expanded to the neighbours of its smaller endpoint (by neighbour count), which
are then probed against the larger endpoint. The cost of a pair with a hub therefore depends only on
its other endpoint, and a hub's neighbours are never collected into a single task.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from linkcast.functions.measures import (
    NEIGHBOR_WEIGHTS,
    Measure,
    resolve_measure,
    get_required_sums,
)
from linkcast.functions.pairs import ENDPOINT_COLUMNS, canonical_pair
from linkcast.operators.frames import named, require_columns
from linkcast.operators.neighborhoods import (
    SLICE_KEY,
    Neighborhoods,
    neighbor_bit,
    orient_links,
    slice_count,
)
from linkcast.operators.skew import HotKeys, fits_broadcast, salted_join, tiled_join
from linkcast.sources.scratch import materialize

_BLOOM_FILTER_WORDS = 2


class SharedNeighbors:
    """The common neighbours of each pair's two endpoints.

    ``hot`` holds the ids that appear in very many pairs; by default the pairs are scanned to detect
    them. ``carry`` lists additional pair columns that aggregates may reference.

    Set ``few`` when the pairs are small relative to the graph, as in a micro-batch. Intermediate
    results are then materialized, so Spark can broadcast them when small enough and avoid shuffling
    the graph. ``sizes`` makes :meth:`aggregate` add the endpoints' neighbour counts, ``src_k`` and
    ``dst_k``, which are already looked up once per distinct pair.

    Set ``many`` when there are about as many pairs as links. An extra pass over the graph then
    builds a Bloom filter of each larger endpoint's neighbours, which prunes most lookup misses.

    Set ``distinct`` when the pairs are known to be unique, to skip deduplication.
    """

    def __init__(
        self,
        graph: Neighborhoods,
        pairs: DataFrame,
        hot: HotKeys | None = None,
        carry: Sequence[str] = (),
        few: bool = False,
        sizes: bool = False,
        many: bool = False,
        distinct: bool = False,
    ):
        require_columns(pairs, "pairs", *ENDPOINT_COLUMNS)
        self.hot = hot or HotKeys.of(pairs, *ENDPOINT_COLUMNS)
        self._graph = graph
        self._pairs = pairs
        self._carry = carry
        self._few = few
        self._sizes = sizes
        self._many = many
        self._distinct = distinct

    def rows(self) -> DataFrame:
        """Return one ``src, dst, nbr`` row per distinct pair and shared neighbour.

        The structs ``src_link`` and ``dst_link`` hold the attributes of each link to ``nbr``.
        """
        # A link can be a skewed join key only if both of its endpoints are hot.
        link_split = (self.hot | self._graph.hot).split(*ENDPOINT_COLUMNS, by="small")
        probes = self._beside_smaller_end().select("*", *canonical_pair("large", "nbr"))
        probes = probes.withColumn("ahead", expr("large <= nbr")).drop("large", "nbr")
        matches = self._graph.join(
            probes, self._graph.links, ENDPOINT_COLUMNS, link_split, "inner"
        )
        oriented = orient_links(matches, "ahead")
        return oriented.withColumn("large_link", self._link_values()).selectExpr(
            "IF(src_is_small, small, id) AS src",
            "IF(src_is_small, id, small) AS dst",
            "nbr",
            "IF(src_is_small, small_link, large_link) AS src_link",
            "IF(src_is_small, large_link, small_link) AS dst_link",
            *(f"pair_{name} AS {name}" for name in self._carry),
        )

    def aggregate(
        self, aggs: Mapping[str, Column], vertex_attrs: DataFrame | None = None
    ) -> DataFrame:
        """Add aggregates over :meth:`rows` to every input pair, or 0 if it shares no neighbours.

        The aggregates may also reference the columns of ``vertex_attrs``, a table with one row per
        vertex ``id`` that is joined on the shared neighbour.
        """
        (shared, group_cols), key_cols = self._rows_to_aggregate(), [
            *ENDPOINT_COLUMNS,
            *self._carry,
        ]
        if vertex_attrs is not None:
            graph = self._graph
            vertex_attrs = vertex_attrs.withColumnRenamed("id", "nbr")
            shared = graph.hot.lookup(
                shared, vertex_attrs, "nbr", join=graph.join, by=group_cols
            )
        per_pair = shared.groupBy(*group_cols).agg(*named(aggs))
        added_cols = list(aggs)
        if self._sizes:
            per_pair = self._sized_pairs.join(per_pair, group_cols, "left")
            added_cols += ["src_k", "dst_k"]
            if self._distinct:
                return per_pair.fillna(0, added_cols).select(
                    *self._pairs.columns, *added_cols
                )
        # A struct join key is null-safe, so pairs with a null endpoint also match.
        join_key = struct(*key_cols).alias("_pair")
        split = self.hot.split(*(f"_pair.{endpoint}" for endpoint in ENDPOINT_COLUMNS))
        keyed_pairs = self._pairs.select("*", join_key)
        keyed_aggs = per_pair.select(join_key, *added_cols)
        joined = salted_join(keyed_pairs, keyed_aggs, ["_pair"], split, "left")
        return joined.fillna(0, added_cols).select(*self._pairs.columns, *added_cols)

    def _rows_to_aggregate(self) -> tuple[DataFrame, list[str]]:
        """Return one row per distinct pair and shared neighbour, and the pair's key columns."""
        return self.rows(), [*ENDPOINT_COLUMNS, *self._carry]

    @cached_property
    def _sized_pairs(self) -> DataFrame:
        distinct_pairs = self._pairs
        if not self._distinct:
            distinct_pairs = distinct_pairs.select(
                *ENDPOINT_COLUMNS, *self._carry
            ).distinct()
        if self._sizes:
            return self._stored(
                self._graph.with_sizes(distinct_pairs, self.hot, how="left")
            )
        return self._graph.with_sizes(distinct_pairs, self.hot)

    def _stored(self, sized_pairs: DataFrame) -> DataFrame:
        return materialize(sized_pairs)

    def _beside_smaller_end(self) -> DataFrame:
        """Orient each distinct pair as ``small, large`` and join every ``nbr`` of ``small``."""
        graph = self._graph
        known_pairs = self._sized_pairs.filter("src_k > 0 AND dst_k > 0")
        smaller_endpoints = known_pairs.selectExpr(
            "IF(src_k <= dst_k, src, dst) AS id",
            "least(src_k, dst_k) AS neighbor_count",
        )
        oriented = known_pairs.selectExpr(
            "IF(src_k <= dst_k, src, dst) AS small",
            "IF(src_k <= dst_k, dst, src) AS large",
            "src_k <= dst_k AS src_is_small",
            *(f"{name} AS pair_{name}" for name in self._carry),
        )
        adjacency = graph.adjacency_for(smaller_endpoints).select(
            col("id").alias("small"), "nbr", self._link_values().alias("small_link")
        )
        adjacency_split = graph.hot.split("small", by="nbr")
        if self._few:
            return materialize(
                salted_join(
                    adjacency, materialize(oriented), ["small"], adjacency_split
                )
            )
        pair_split = self.hot.split("small", by="large")
        if not self._many:
            return tiled_join(
                oriented, adjacency, ["small"], pair_split, adjacency_split
            )
        bloom_bits = {
            f"sieve{seed}": neighbor_bit(seed) for seed in range(_BLOOM_FILTER_WORDS)
        }
        bloom_words = named({name: bit_or(bit) for name, bit in bloom_bits.items()})
        bloom_filters = graph.adjacency.groupBy(col("id").alias("large")).agg(
            *bloom_words
        )
        oriented = self.hot.lookup(oriented, bloom_filters, "large")
        probes = tiled_join(oriented, adjacency, ["small"], pair_split, adjacency_split)
        for name, bit in bloom_bits.items():
            probes = probes.filter(col(name).bitwiseAND(bit) != 0).drop(name)
        return probes

    def _link_values(self) -> Column:
        return struct(*self._graph.adjacency.drop("id", "nbr").columns)


class _SharedNeighborIds(SharedNeighbors):
    """Shared neighbours without link attributes, which is cheaper for large sets of pairs.

    The smaller endpoint's neighbours are shuffled as one array instead of one row each, and are
    intersected with the larger endpoint's array. They are probed individually only when the larger
    endpoint has multiple slices. Matches are keyed by a surrogate pair key instead of the two ids.
    """

    def _stored(self, sized_pairs: DataFrame) -> DataFrame:
        surrogate_key = {} if self._many else {"_number": monotonically_increasing_id()}
        return materialize(sized_pairs.withColumns(surrogate_key))

    def _rows_to_aggregate(self) -> tuple[DataFrame, list[str]]:
        if self._many or not self._sizes or fits_broadcast(self._sized_pairs):
            return super()._rows_to_aggregate()
        graph = self._graph
        slice_size = self._graph.slice_size
        slices = graph.slices()
        slice_split = self._crowded_slices().split("id", by="_number")
        neighbor_lists = slices.groupBy(*SLICE_KEY).agg(
            collect_list("nbr").alias("nbrs")
        )

        def join_slices(pairs: DataFrame, table: DataFrame) -> DataFrame:
            slice_index = explode(sequence(lit(0), slice_count(slice_size, "k") - 1))
            exploded = pairs.withColumn("slice", slice_index).drop("k")
            return graph.join(exploded, table, SLICE_KEY, slice_split, "inner")

        oriented = self._sized_pairs.filter("src_k > 0 AND dst_k > 0").selectExpr(
            "IF(src_k <= dst_k, src, dst) AS id",
            "IF(src_k <= dst_k, dst, src) AS other",
            "_number",
            "least(src_k, dst_k) AS k",
            "greatest(src_k, dst_k) AS other_k",
        )
        list_probes = join_slices(
            oriented.filter(f"other_k <= {slice_size}"), neighbor_lists
        ).selectExpr("other AS id", "_number", "other_k AS k", "nbrs AS asked")
        shared_neighbor = expr("explode(array_intersect(nbrs, asked)) AS nbr")
        list_matches = join_slices(list_probes, neighbor_lists).select(
            "_number", shared_neighbor
        )

        probes = join_slices(oriented.filter(f"other_k > {slice_size}"), slices)
        probes = probes.select("_number", "nbr", *canonical_pair("other", "nbr"))
        links = graph.links_for(
            graph.vertices.filter(f"neighbor_count > {slice_size}")
        ).select(*ENDPOINT_COLUMNS)
        link_split = (self.hot | graph.hot).split(*ENDPOINT_COLUMNS, by="_number")
        link_matches = graph.join(
            probes, links, ENDPOINT_COLUMNS, link_split, "left_semi"
        ).drop(*ENDPOINT_COLUMNS)
        return list_matches.unionByName(link_matches), ["_number"]

    def _crowded_slices(self) -> HotKeys:
        """Return the hot keys of the slice joins. The largest hub's slices are never looked up."""
        if not self.hot.salts:
            return self.hot
        slice_size = self._graph.slice_size
        lookups = self._sized_pairs.filter("src_k > 0 AND dst_k > 0").selectExpr(
            f"stack(2, src, src_k <= greatest(dst_k, {slice_size}),"
            f" dst, dst_k <= greatest(src_k - 1, {slice_size})) AS (id, is_asked)"
        )
        return HotKeys.of(lookups.filter("is_asked"), "id")


def common_neighbors(graph: Neighborhoods, pairs: DataFrame) -> DataFrame:
    """Return ``src, dst, nbr`` for each distinct pair and each neighbour of both endpoints."""
    return SharedNeighbors(graph, pairs).rows().select(*ENDPOINT_COLUMNS, "nbr")


def score_pairs(
    graph: Neighborhoods,
    pairs: DataFrame,
    measures: Sequence[str | Measure],
    degrees: DataFrame | None = None,
    hot: HotKeys | None = None,
    many: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Add one column per measure to every row of ``pairs``.

    Duplicates, orientation, self-pairs, already linked pairs and extra columns are all preserved.
    A null or unknown endpoint has no neighbours. ``degrees`` (``id, degree``) overrides the graph's
    degrees; shared neighbours missing from it contribute nothing to the degree sum. For ``hot``,
    ``many`` and ``distinct``, see :class:`SharedNeighbors`.
    """
    require_columns(pairs, "pairs", *ENDPOINT_COLUMNS)
    resolved_measures = [resolve_measure(measure) for measure in measures]
    sum_names = get_required_sums(resolved_measures)
    measure_names = {measure.name.lower() for measure in resolved_measures}
    passthrough_cols = [
        pairs[f"`{name}`"]
        for name in pairs.columns
        if name.lower() not in measure_names
    ]
    input_pairs = pairs.select(
        *ENDPOINT_COLUMNS, struct(*passthrough_cols).alias("given")
    )
    needs_sizes = any(measure.uses_sizes for measure in resolved_measures)
    shared = _SharedNeighborIds(
        graph, input_pairs, hot, sizes=needs_sizes, many=many, distinct=distinct
    )
    vertex_attrs = (
        None if sum_names == ["cn"] else _with_degrees(graph.vertices, degrees)
    )
    aggregated = shared.aggregate(
        {name: F.sum(expr(NEIGHBOR_WEIGHTS[name])) for name in sum_names}, vertex_attrs
    )
    return aggregated.select(
        "given.*", *(measure.column() for measure in resolved_measures)
    )


def rank_pairs(
    graph: Neighborhoods,
    pairs: DataFrame,
    measure: str,
    degrees: DataFrame | None = None,
) -> DataFrame:
    """Score the pairs and sort by descending score, nulls last, breaking ties by ``src, dst``."""
    score_desc = resolve_measure(measure).comparable().desc_nulls_last()
    return score_pairs(graph, pairs, [measure], degrees).orderBy(
        score_desc, *ENDPOINT_COLUMNS
    )


def fill_null_scores(scored: DataFrame, *score_cols: str) -> DataFrame:
    """Replace null and NaN with 0 in ``score_cols``. Non-numeric columns are ignored."""
    return scored.fillna(0, list(score_cols))


def _with_degrees(vertices: DataFrame, degrees: DataFrame | None) -> DataFrame:
    if degrees is None:
        return vertices
    require_columns(degrees, "degrees", "id", "degree")
    return vertices.drop("degree").join(degrees.select("id", "degree"), "id", "left")
