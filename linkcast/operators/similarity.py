"""Find vertices with similar or identical neighbourhoods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    struct,
    xxhash64,
)

from linkcast.functions.pairs import ENDPOINT_COLUMNS, canonical_pair
from linkcast.operators.frames import union_by_name
from linkcast.operators.graph import with_group_columns
from linkcast.operators.neighborhoods import Neighborhoods, neighbor_bit, neighbors
from linkcast.operators.ordering import number_rows
from linkcast.operators.scoring import score_pairs
from linkcast.operators.skew import Split, broadcast_if_small, tiled_join
from linkcast.settings import slice_rows
from linkcast.sources.scratch import materialize

# Prevents floating-point error in the bounds from pruning a pair that is exactly on the threshold.
_ROUNDING_MARGIN = 1e-9
_SLICES_PER_WINDOW = 10


def find_similar_pairs(
    graph: Neighborhoods,
    min_jaccard: float,
    min_shared: int = 1,
    min_neighbors: int = 1,
) -> DataFrame:
    """Return ``src < dst, cn, jaccard`` for every pair that meets all three thresholds.

    This is a prefix-filter join (Xiao, Wang, Lin and Yu, 2008). With neighbours sorted by ascending
    frequency, two similar vertices must share a neighbour in their prefixes. Hubs sort last, so
    they generate candidates only for vertices with few other neighbours. The remaining candidates
    are then scored exactly.

    Each neighbour also sets one bit of the vertex's 64-bit bitmap, ``bits``. A bit set for only one
    endpoint proves an unshared neighbour, which prunes most pairs before the shuffle.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    # Minimum overlap, as a fraction of the larger neighbour count and of the sum of both counts.
    larger_ratio = min_jaccard - _ROUNDING_MARGIN
    combined_ratio = larger_ratio / (1 + larger_ratio)
    ordered = _order_neighbors_by_rarity(
        graph, max(min_shared, min_neighbors), larger_ratio
    )
    prefixes = materialize(
        ordered.filter(_passes_prefix_filter(col("k") * larger_ratio, min_shared))
    )

    def rename_for_endpoint(df: DataFrame, endpoint: str) -> DataFrame:
        renames = {name: f"{endpoint}_{name}" for name in ("k", "rest", "bits")}
        return df.withColumnsRenamed({"id": endpoint, **renames})

    src_prefixes = rename_for_endpoint(
        prefixes.filter(
            _passes_prefix_filter(col("k") * 2 * combined_ratio, min_shared)
        ),
        "src",
    )
    splits = [
        Split.sized(graph.spark, col("nbr_k"), by=endpoint)
        for endpoint in ENDPOINT_COLUMNS
    ]
    min_overlap = greatest(lit(min_shared), expr("src_k + dst_k") * combined_ratio)
    candidates = (
        tiled_join(
            src_prefixes,
            rename_for_endpoint(prefixes, "dst"),
            ["nbr", "nbr_k"],
            *splits,
        )
        .filter("src_k < dst_k OR (src_k = dst_k AND src < dst)")
        .filter(col("src_k") >= min_overlap)
        .filter(
            expr("src_k + dst_k - zeroifnull(bit_count(src_bits ^ dst_bits))")
            >= 2 * min_overlap
        )
        .groupBy(*ENDPOINT_COLUMNS, "src_k", "dst_k")
        .agg(expr("count(*) + least(min(src_rest), min(dst_rest)) AS reachable"))
        .filter(col("reachable") >= min_overlap)
    )
    scored = score_pairs(
        graph, materialize(candidates.select(*canonical_pair())), ["cn", "jaccard"]
    )
    return scored.filter((col("cn") >= min_shared) & (col("jaccard") >= min_jaccard))


def find_twin_vertices(edges: DataFrame) -> DataFrame:
    """Return ``id, group_id, group_size, neighbor_count`` for vertices with identical neighbours.

    Each neighbour set is identified by its size and a 192-bit digest that is aggregated
    incrementally, so no set is ever collected, regardless of its size.
    """
    digest = [
        bit_xor(xxhash64(lit(seed), "nbr")).alias(f"part{seed}") for seed in range(3)
    ]
    signature = struct(count("*").alias("neighbor_count"), *digest).alias("signature")
    signatures = neighbors(edges).groupBy("id").agg(signature)
    return (
        with_group_columns(signatures, "signature")
        .filter("group_size >= 2")
        .select("id", "group_id", "group_size", "signature.neighbor_count")
    )


def _order_neighbors_by_rarity(
    graph: Neighborhoods, min_size: int, size_ratio: float
) -> DataFrame:
    """Return ``id, k, nbr, nbr_k`` and ``rest``, the number of neighbours that sort after ``nbr``.

    Neighbours are sorted by ascending frequency. The largest vertex is excluded if no other is
    within ``size_ratio`` of its size. Small vertices use a regular window; only they get ``bits``.
    """
    top_two = (
        graph.vertices.select("neighbor_count").orderBy(desc("neighbor_count")).take(2)
    )
    max_size = top_two[1][0] / size_ratio if len(top_two) == 2 else 0
    max_window_rows = _SLICES_PER_WINDOW * slice_rows(graph.spark)
    sizes = graph.vertices.selectExpr("id", "neighbor_count AS k")
    # The window counts the neighbours of small vertices, so only the few large ones need a lookup.
    large_sizes = broadcast_if_small(
        materialize(sizes.filter(col("k") > max_window_rows))
    )
    adjacency = graph.hot.lookup(
        graph.adjacency.select("id", "nbr"), large_sizes, "id", how="left"
    )
    is_small = col("k").isNull()
    in_size_range = col("k").between(min_size, max_size)
    adjacency = graph.hot.lookup(
        adjacency.filter(is_small | in_size_range), sizes.toDF("nbr", "nbr_k"), "nbr"
    )
    order = ["nbr_k", "nbr"]
    ordered_window = Window.partitionBy("id").orderBy(*order)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "k": count("*").over(full_window),
        "place": row_number().over(ordered_window),
        "bits": bit_or(neighbor_bit()).over(full_window),
    }
    if max_size <= max_window_rows:
        ranked = adjacency.withColumns(window_cols)
    else:
        adjacency = materialize(adjacency)
        large_ranked = number_rows(adjacency.filter(~is_small), "place", order, ["id"])
        ranked = union_by_name(
            adjacency.filter(is_small).withColumns(window_cols), large_ranked
        )
    return (
        ranked.filter(in_size_range).withColumn("rest", expr("k - place")).drop("place")
    )


def _passes_prefix_filter(min_overlap: Column, min_shared: int) -> Column:
    """Check whether the required overlap is still reachable starting from this neighbour."""
    return expr("nbr_k > 1") & (
        col("rest") + 1 >= greatest(min_overlap, lit(min_shared))
    )
