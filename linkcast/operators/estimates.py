"""Approximate graph metrics that use sketches and sampling to avoid exact computation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    explode_both_directions,
    has_both_endpoints,
)
from linkcast.operators.best_links import best_links
from linkcast.operators.frames import (
    build_report_spine,
    require_columns,
    union_by_name,
    total,
)
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.skew import HotKeys
from linkcast.operators.two_hop import TwoHop
from linkcast.sources.scratch import materialize, materialize_step

# Log2 of the sketch sizes. Their standard errors are about 1.6%, 2.3% and at most 0.03.
_NEIGHBOR_SKETCH_BITS = 12
_REACH_SKETCH_BITS = 11
_OVERLAP_SKETCH_BITS = 8

# A count is accepted once six standard errors lie within the larger of these two tolerances.
_COUNT_TOLERANCE = 50
_COUNT_RELATIVE_TOLERANCE = 0.1


def estimate_neighbor_counts(edges: DataFrame) -> DataFrame:
    """Return ``id, neighbor_estimate`` using HyperLogLog, in one shuffle without deduplication."""
    sketch = hll_sketch_agg(xxhash64("nbr"), _NEIGHBOR_SKETCH_BITS)
    estimate = hll_sketch_estimate(sketch).alias("neighbor_estimate")
    return _explode_edge_ends(edges).groupBy("id").agg(estimate)


def estimate_two_hop_reach(graph: Neighborhoods) -> DataFrame:
    """Return ``id, reach_estimate``: the number of vertices within two hops, including itself.

    Each vertex builds a HyperLogLog sketch of itself and its neighbours, then merges its
    neighbours' sketches (Boldi, Rosa and Vigna, 2011). A hub therefore propagates a fixed-size
    sketch instead of its adjacency list.
    """
    sketches = graph.adjacency.groupBy("id").agg(
        hll_union(
            hll_sketch_agg(xxhash64("nbr"), _REACH_SKETCH_BITS),
            hll_sketch_agg(xxhash64("id"), _REACH_SKETCH_BITS),
        ).alias("sketch")
    )
    propagated = graph.hot.lookup(graph.adjacency, sketches, "id")
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("reach_estimate")
    return propagated.groupBy(col("nbr").alias("id")).agg(estimate)


def estimate_jaccard(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``jaccard_estimate`` to the pairs, using theta sketches of each endpoint's neighbours.

    A sketch retains at most a few hundred hashes, so the cost per pair is independent of degree.
    The estimate is exact when both endpoints have fewer neighbours than that.
    """
    sketch = theta_sketch_agg(xxhash64("nbr"), _OVERLAP_SKETCH_BITS)
    sketches = materialize(
        _explode_edge_ends(edges).groupBy("id").agg(sketch.alias("sketch"))
    )
    hot_keys = HotKeys.of(pairs, *ENDPOINT_COLUMNS)
    joined = pairs
    for endpoint in ENDPOINT_COLUMNS:
        joined = hot_keys.lookup(
            joined, sketches.toDF(endpoint, f"{endpoint}_sketch"), endpoint, how="left"
        )
    src_sketch = col("src_sketch")
    dst_sketch = col("dst_sketch")
    # The union is sized to hold both sketches, so its sampling rate matches the intersection's.
    union_size = theta_sketch_estimate(
        theta_union(src_sketch, dst_sketch, _OVERLAP_SKETCH_BITS + 2)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection(src_sketch, dst_sketch)
    )
    estimate = when(
        src_sketch.isNotNull() | dst_sketch.isNotNull(),
        coalesce(intersection_size / union_size, lit(0.0)),
    )
    return joined.select(*pairs.columns, estimate.alias("jaccard_estimate"))


def estimate_cutoffs(
    scored: DataFrame,
    score_columns: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate score percentiles as ``measure, pct, pairs, cutoff``.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = [percent / 100 for percent in percents]
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("pairs"),
            percentile_approx(col(name).cast("double"), quantiles, accuracy).alias(
                "cutoffs"
            ),
        )
        for name in score_columns
    ]
    return (
        scored.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("measure", "pairs", posexplode("cutoffs").alias("place", "cutoff"))
        .select(
            "measure", get(lit(list(percents)), "place").alias("pct"), "pairs", "cutoff"
        )
    )


def estimate_candidate_counts(
    two_hop: TwoHop, thresholds: Sequence[int], sampled_walks: int = 1_000_000
) -> DataFrame:
    """Estimate the number of unlinked pairs with at least ``min_cn`` common neighbours.

    Returns ``min_cn, pair_estimate`` for each threshold. Vertices are randomly coloured, and only
    pairs of the same colour are sampled. The sample starts at about ``sampled_walks`` walks and
    grows until every estimate is within 10% or 50 pairs.
    """
    spine = build_report_spine(two_hop.spark, "min_cn", thresholds)
    tolerance = greatest(
        lit(_COUNT_TOLERANCE), col("pairs") * _COUNT_RELATIVE_TOLERANCE
    )

    def aggregate_sample(num_colors: int) -> DataFrame:
        partial_counts = union_by_name(
            spine, _count_sampled_pairs(two_hop, thresholds, num_colors)
        )
        return partial_counts.groupBy("min_cn").agg(total("pairs"), total("sampled"))

    num_colors = two_hop.colors_for(sampled_walks)
    while True:
        counts = materialize_step(two_hop.spark, partial(aggregate_sample, num_colors))
        # Add a pseudocount of 10 to allow for pairs that the sample misses entirely.
        std_error = sqrt((col("sampled") + 10.0) * num_colors * (num_colors - 1))
        if counts.filter(6 * std_error > tolerance).isEmpty():
            break
        num_colors = max(1, num_colors // 4)
    running_min = F.min("pairs").over(Window.orderBy("min_cn"))
    estimate = F.round(greatest(running_min, lit(0))).cast("long")
    return counts.select("min_cn", estimate.alias("pair_estimate"))


def near_best_links(
    graph: Neighborhoods,
    measure: str,
    limit: int,
    min_score_ratio: float = 0.9,
    hub_size: int = 24,
) -> DataFrame:
    """Return each vertex's approximate top ``limit`` as ``id, candidate`` and the exact score.

    Walks are expanded through vertices with at most ``hub_size`` neighbours, and through larger
    ones that overflow a vertex's hub list; all common neighbours still count towards each score.
    The search stops early for a vertex if a bound proves that its scores sum to at least
    ``min_score_ratio`` of the optimum. Other vertices fall back to the exact search. The measure
    must be a plain sum, such as ``adamic_adar``.
    """
    return best_links(
        TwoHop(graph, hub_size), measure, limit, share=min_score_ratio
    ).drop("link_rank")


def _explode_edge_ends(edges: DataFrame) -> DataFrame:
    require_columns(edges, "edges", *ENDPOINT_COLUMNS)
    return edges.filter(has_both_endpoints()).select(explode_both_directions())


def _count_sampled_pairs(
    two_hop: TwoHop, thresholds: Sequence[int], num_colors: int
) -> DataFrame:
    """Count sampled pairs by common hubs only, then correct for close or linked pairs."""
    hub_counts = two_hop.hub_partners(num_colors).selectExpr(
        "at_least AS min_cn", "partners / 2 AS found"
    )
    correction_sql = "int(cn >= min_cn AND NOT linked) - int(hub_cn >= min_cn)"
    corrections = (
        two_hop.close_pairs(colors=num_colors)
        .withColumn("min_cn", explode(lit(list(thresholds))))
        .selectExpr("min_cn", f"double({correction_sql}) AS found")
    )
    counts = union_by_name(hub_counts, corrections).filter(
        col("min_cn").isin(*thresholds)
    )
    return counts.selectExpr(
        "min_cn", f"found * {num_colors} AS pairs", "abs(found) AS sampled"
    )
