"""Link prediction for a small set of focus vertices.

A two-hop expansion from a focus reaches every vertex that has a common neighbour with it, in at
most one pass over the graph. ``focuses`` is a DataFrame with an ``id`` column; null and duplicate
ids are ignored. To predict for many or all vertices, see :mod:`linkcast.operators.best_links`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from linkcast.functions.measures import (
    NEIGHBOR_WEIGHTS,
    Measure,
    resolve_measure,
    neighbor_weights,
    get_required_sums,
)
from linkcast.functions.pairs import ENDPOINT_COLUMNS, canonical_pair
from linkcast.operators.frames import union_by_name, total
from linkcast.operators.graph import distinct_ids
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.ordering import number_rows, top_n_per_group
from linkcast.operators.passes import task_count
from linkcast.operators.scoring import common_neighbors
from linkcast.operators.skew import Split, fits_broadcast, salted_join, tiled_join
from linkcast.sources.scratch import materialize


def aggregate_two_hop_pairs(
    graph: Neighborhoods, focuses: DataFrame, sums: Sequence[str] = ("cn",)
) -> DataFrame:
    """Return ``focus, candidate``, the ``sums`` over common neighbours, and ``linked`` (0 or 1).

    There is one row for each vertex one or two hops from a focus, including the focus itself.
    """
    walks = _expand_walks(graph, distinct_ids(focuses), sums)
    return walks.groupBy("focus", "candidate").agg(*map(total, [*sums, "linked"]))


def score_non_neighbors(
    graph: Neighborhoods,
    focuses: DataFrame,
    measures: Sequence[str],
    vertices: DataFrame | None = None,
) -> DataFrame:
    """Return ``focus, candidate`` and the measures for every non-neighbour of each focus.

    Candidates with no common neighbours are included; the focus itself is not. Focuses and
    candidates are restricted to ``vertices``, which defaults to the graph's edge endpoints.
    """
    resolved_measures = [resolve_measure(measure) for measure in measures]
    sums = get_required_sums(resolved_measures)
    neighbor_counts = _sizes(graph, vertices)
    all_pairs = salted_join(
        neighbor_counts.toDF("candidate", "dst_k"),
        neighbor_counts.join(distinct_ids(focuses), "id", "left_semi").toDF(
            "focus", "src_k"
        ),
        on=[],
        split=Split.evenly(graph.spark, by="candidate"),
    )
    return (
        union_by_name(
            all_pairs.withColumn("eligible", lit(1)),
            _expand_walks(graph, distinct_ids(focuses), sums),
        )
        .repartition(_all_pairs_task_count(graph, focuses, vertices), "candidate")
        .groupBy("focus", "candidate")
        .agg(*map(total, [*sums, "linked", "eligible", "src_k", "dst_k"]))
        .filter("eligible = 1 AND linked = 0 AND candidate != focus")
        .select(
            "focus", "candidate", *(measure.column() for measure in resolved_measures)
        )
    )


def rank_potential_links(
    graph: Neighborhoods, focuses: DataFrame, measure: str
) -> DataFrame:
    """Return ``focus, src, dst``, the score and ``link_rank`` for each potential link of a focus.

    ``src`` is the smaller id. Null scores rank last, and ties are broken by ``src, dst``.
    """
    scored = score_non_neighbors(graph, focuses, [measure])
    # Within a focus, ordering by candidate is equivalent to ordering by (src, dst).
    order_by = [resolve_measure(measure).comparable().desc_nulls_last(), "candidate"]
    num_tasks = _all_pairs_task_count(graph, focuses)
    ranked = number_rows(scored, "link_rank", order_by, ["focus"], ranges=num_tasks)
    return ranked.select(
        "focus", *canonical_pair("focus", "candidate"), measure, "link_rank"
    )


def recommend_links(
    graph: Neighborhoods,
    focuses: DataFrame,
    measures: Sequence[str],
    by: str,
    limit: int | None = None,
    vertices: DataFrame | None = None,
) -> DataFrame:
    """Return up to ``limit`` non-neighbours per focus, with ``link_rank`` by the measure ``by``.

    With a limit, each focus is scored only against vertices within two hops, plus enough fallback
    candidates to reach the limit.
    """
    measure_names = list(dict.fromkeys([*measures, by]))
    rank_measure = resolve_measure(by)
    order_by = [rank_measure.comparable().desc_nulls_last(), "candidate"]
    if limit is None:
        scored = score_non_neighbors(graph, focuses, measure_names, vertices)
        num_tasks = _all_pairs_task_count(graph, focuses, vertices)
        return number_rows(scored, "link_rank", order_by, ["focus"], ranges=num_tasks)

    resolved_measures = [resolve_measure(name) for name in measure_names]
    sums = get_required_sums(resolved_measures)
    neighbor_counts = _sizes(graph, vertices)
    valid_focuses = materialize(
        neighbor_counts.join(distinct_ids(focuses), "id", "left_semi")
    )
    fallbacks = _fallback_candidates(
        neighbor_counts, valid_focuses.toDF("focus", "src_k"), rank_measure, limit
    )
    scored = (
        union_by_name(
            fallbacks, _expand_walks(graph, valid_focuses.toDF("id", "src_k"), sums)
        )
        .groupBy("focus", "src_k", "candidate")
        .agg(*map(total, [*sums, "linked"]))
        .filter("linked = 0 AND candidate != focus")
        .join(neighbor_counts.toDF("candidate", "dst_k"), "candidate")
        .select(
            "focus", "candidate", *(measure.column() for measure in resolved_measures)
        )
    )
    return top_n_per_group(scored, limit, order_by, ["focus"])


def explain_links(
    graph: Neighborhoods, focuses: DataFrame, limit: int, reasons: int
) -> DataFrame:
    """Return each focus's top links by ``cn``, with the common neighbours that explain them.

    ``via`` lists up to ``reasons`` common neighbours, in ascending order of neighbour count.
    """
    candidates = aggregate_two_hop_pairs(graph, focuses).filter(
        "linked = 0 AND candidate != focus"
    )
    top_links = materialize(
        top_n_per_group(candidates, limit, [desc("cn"), "candidate"], ["focus"])
    )
    shared_neighbors = common_neighbors(
        graph, top_links.selectExpr("focus AS src", "candidate AS dst")
    )
    with_counts = shared_neighbors.join(
        graph.vertices.withColumnRenamed("id", "nbr"), "nbr"
    )
    explanations = (
        top_n_per_group(
            with_counts,
            reasons,
            ["neighbor_count", "nbr"],
            ENDPOINT_COLUMNS,
            name="place",
        )
        .groupBy(col("src").alias("focus"), col("dst").alias("candidate"))
        .agg(sort_array(collect_list(struct("place", "nbr")))["nbr"].alias("via"))
    )
    return top_links.drop("linked").join(explanations, ["focus", "candidate"])


def _sizes(graph: Neighborhoods, vertices: DataFrame | None) -> DataFrame:
    """Return ``id, neighbor_count`` for ``vertices``, defaulting to the graph's edge endpoints."""
    neighbor_counts = graph.vertices.select("id", "neighbor_count")
    if vertices is None:
        return neighbor_counts
    joined = distinct_ids(vertices).join(neighbor_counts, "id", "left")
    return materialize(joined.fillna(0, ["neighbor_count"]))


def _all_pairs_task_count(
    graph: Neighborhoods, focuses: DataFrame, vertices: DataFrame | None = None
) -> int:
    """Return the task count for the cross join of focuses and vertices, based on its row count.

    These rows compress well, so Spark's size-based estimate would give too few tasks.
    """
    candidates = graph.vertices if vertices is None else vertices
    num_pairs = distinct_ids(focuses).count() * candidates.count()
    return max(graph.partitions, task_count(graph.spark, num_pairs))


def _fallback_candidates(
    neighbor_counts: DataFrame, focuses: DataFrame, rank_measure: Measure, limit: int
) -> DataFrame:
    """Return ``focus, src_k, candidate`` for the top candidates assuming no common neighbours.

    Their order depends at most on whether the focus has an edge, so there are two rankings
    (``queue``). Each is split into buckets that double in size (``stretch``). A focus may need to
    skip itself and its neighbours, so it is joined to the buckets that cover the first
    ``src_k + limit + 1`` ranks.
    """
    no_overlap_inputs = dict.fromkeys(NEIGHBOR_WEIGHTS, "0L") | {"src_k": "queue"}
    order_by = [
        expr(rank_measure.comparable_sql(no_overlap_inputs)).desc_nulls_last(),
        "candidate",
    ]
    candidates = neighbor_counts.toDF("candidate", "dst_k").withColumn(
        "queue", explode(lit([0, 1]))
    )
    max_rank = (focuses.agg(F.max("src_k")).first()[0] or 0) + limit + 1
    candidate_buckets = top_n_per_group(
        candidates, max_rank, order_by, ["queue"], "turn"
    ).selectExpr("queue", "ceil(log2(turn)) AS stretch", "candidate")
    focus_buckets = focuses.selectExpr(
        "*",
        "int(src_k > 0) AS queue",
        f"explode(sequence(0L, ceil(log2(src_k + {limit + 1})))) AS stretch",
    )
    candidate_split = Split.sized(
        neighbor_counts.sparkSession, F.pow(2, "stretch"), by="candidate"
    )
    focus_split = Split.evenly(neighbor_counts.sparkSession, by="focus")
    return tiled_join(
        focus_buckets,
        candidate_buckets,
        ["queue", "stretch"],
        focus_split,
        candidate_split,
    )


def _expand_walks(
    graph: Neighborhoods, focuses: DataFrame, sums: Sequence[str]
) -> DataFrame:
    """Return one row per one-hop or two-hop walk from a focus.

    One-hop rows set ``linked``; two-hop rows carry the weights of the intermediate vertex.
    ``focuses`` must have one row per ``id``, and its other columns are passed through.
    """
    focus_columns = ["focus", *focuses.drop("id").columns]
    first_hop = graph.step(focuses.withColumn("focus", col("id"))).selectExpr(
        *focus_columns, "nbr AS id"
    )
    first_hop = materialize(first_hop)
    # A hub's first-hop rows compress well, so size-based partitioning could put them in one task.
    num_tasks = None if fits_broadcast(first_hop) else graph.partitions
    weighted_columns = [*focus_columns, "id", *neighbor_weights(sums)]
    if set(sums) == {"cn"}:
        intermediates = first_hop.select(weighted_columns)
    else:
        with_counts = salted_join(
            first_hop, graph.vertices, ["id"], None, tasks=num_tasks
        )
        intermediates = materialize(with_counts.select(weighted_columns))
    return union_by_name(
        first_hop.selectExpr(*focus_columns, "id AS candidate", "1L AS linked"),
        graph.step(intermediates, num_tasks).selectExpr(
            *focus_columns, "nbr AS candidate", *sums
        ),
    )
