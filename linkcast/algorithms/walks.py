"""Graph traversals from focus vertices: hop distances, Katz scores and rooted PageRank.

Focus vertices are processed in batches (``team``). Each focus has an index (``lane``) that selects
a column or a bit in its batch's rows, so one pass over the graph advances the whole batch a step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit

from linkcast.algorithms.diffusion import choose_blocks_and_batch_size, diffuse
from linkcast.algorithms.routes import Routes
from linkcast.operators.frames import union_by_name
from linkcast.operators.graph import distinct_ids
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.ordering import top_n_per_group
from linkcast.operators.skew import Split, make_id_filter, salted_join
from linkcast.sources.scratch import materialize, release

TEAM_SIZE = 32

# Edges are pruned once the frontier has shrunk from its peak size by more than this factor.
_EBB = 8


def hop_distances(graph: Neighborhoods, focuses: DataFrame) -> DataFrame:
    """Return ``focus, id, hops`` for every vertex reachable from each focus, including itself.

    Runs a breadth-first search. In an undirected graph a step can only revisit the last two levels,
    so older levels are not read. Once the searches have covered much of the graph and the frontier
    has shrunk, only edges into unvisited vertices are kept. Small frontiers are broadcast, so the
    long tail of iterations reads only those edges and shuffles very little data.
    """
    lanes = _assign_lanes(_drop_isolated_focuses(graph, focuses), TEAM_SIZE)
    levels = [
        lanes.selectExpr(
            "team", "focus AS id", "shiftleft(1L, lane) AS fresh", "0 AS hops"
        )
    ]
    vertex_count = graph.vertices.count()
    peak_size = 0
    is_pruned = False
    with Routes(
        graph.adjacency.select("id", "nbr"), graph.hot, graph.partitions
    ) as routes:
        while frontier_size := levels[-1].count():
            peak_size = max(peak_size, frontier_size)
            if not is_pruned and peak_size > max(
                frontier_size * _EBB, vertex_count / _EBB
            ):
                routes.keep_arcs_into(_get_unvisited_vertices(graph, levels))
                is_pruned = True
            messages = routes.send(levels[-1], frontier_size).selectExpr(
                "team", "nbr AS id", "fresh"
            )
            recent_visits = union_by_name(*levels[-2:]).selectExpr(
                "team", "id", "fresh AS seen"
            )
            next_level = (
                union_by_name(messages, recent_visits)
                .groupBy("team", "id")
                .agg(expr("bit_or(fresh) & ~zeroifnull(bit_or(seen)) AS fresh"))
                .filter("fresh != 0")
            )
            levels.append(materialize(next_level.withColumn("hops", lit(len(levels)))))
    all_levels = materialize(union_by_name(*levels))
    release(*levels)
    reachable = _expand_per_focus(all_levels, lanes).filter("bit_get(fresh, lane) = 1")
    return reachable.select("focus", "id", "hops")


def katz_scores(
    graph: Neighborhoods, focuses: DataFrame, damping: float = 0.005, steps: int = 5
) -> DataFrame:
    """Return ``focus, candidate, katz`` for the non-neighbours within ``steps`` hops of each focus.

    Every walk of up to ``steps`` steps adds ``damping`` to the power of its length (Katz, 1953).
    """
    scores = _run_random_walk(graph, focuses, lit(damping), steps, inflow=1.0)
    return scores.withColumnRenamed("score", "katz")


def rooted_pagerank(
    graph: Neighborhoods, focuses: DataFrame, restart: float = 0.15, steps: int = 10
) -> DataFrame:
    """Return ``focus, candidate, score`` for the non-neighbours reachable from each focus.

    A random walk restarts at the focus with probability ``restart`` at each step, and ``score`` is
    the exact probability that it is at the candidate after ``steps`` steps.
    """
    return _run_random_walk(
        graph, focuses, (1 - restart) / col("neighbor_count"), steps, inflow=restart
    )


def _run_random_walk(
    graph: Neighborhoods, focuses: DataFrame, weight: Column, steps: int, inflow: float
) -> DataFrame:
    """Diffuse one unit of mass from each focus, adding ``inflow`` at the focus on every step."""
    valid_focuses = _drop_isolated_focuses(graph, focuses)
    blocks, batch_size = choose_blocks_and_batch_size(
        graph, max(valid_focuses.count(), 1)
    )
    lanes = _assign_lanes(valid_focuses, min(batch_size, TEAM_SIZE))
    scores = diffuse(graph, lanes, blocks, weight, steps, inflow)
    focus_scores = salted_join(
        scores, lanes, ["team", "lane"], Split.evenly(graph.spark, by="id")
    )
    return focus_scores.selectExpr("focus", "id AS candidate", "score")


def _get_unvisited_vertices(graph: Neighborhoods, levels: list[DataFrame]) -> DataFrame:
    """Return the vertices that at least one active search has not visited yet."""
    active_masks = levels[-1].groupBy("team").agg(bit_or("fresh").alias("going"))
    active_count = active_masks.selectExpr("sum(bit_count(going))").first()[0]
    visits = salted_join(
        union_by_name(*levels),
        active_masks,
        ["team"],
        Split.evenly(graph.spark, by="id"),
    )
    visit_counts = visits.groupBy("id").agg(
        expr("sum(bit_count(fresh & going)) AS searches")
    )
    return graph.vertices.select("id").join(
        visit_counts.filter(f"searches = {active_count}"), "id", "anti"
    )


def _drop_isolated_focuses(graph: Neighborhoods, focuses: DataFrame) -> DataFrame:
    return materialize(
        make_id_filter(distinct_ids(focuses), "id")(graph.vertices.select("id"))
    )


def _assign_lanes(focuses: DataFrame, batch_size: int) -> DataFrame:
    """Return ``focus, team, lane`` for a materialized DataFrame of distinct focus vertices."""
    lanes = top_n_per_group(
        focuses, max(focuses.count(), 1), ["id"], name="number"
    ).selectExpr(
        "id AS focus",
        f"(number - 1) DIV {batch_size} AS team",
        f"int((number - 1) % {batch_size}) AS lane",
    )
    return materialize(lanes)


def _expand_per_focus(rows: DataFrame, lanes: DataFrame) -> DataFrame:
    """Replicate each row once per focus in its batch."""
    return salted_join(rows, lanes, ["team"], Split.evenly(rows.sparkSession, by="id"))
