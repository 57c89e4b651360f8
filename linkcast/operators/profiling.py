"""Exact data quality and graph statistics, used to validate and size a run before starting it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    has_distinct_endpoints,
    has_both_endpoints,
)
from linkcast.operators.candidates import between
from linkcast.operators.frames import union_by_name, total
from linkcast.operators.graph import distinct_ids
from linkcast.operators.neighborhoods import (
    Neighborhoods,
    to_adjacency,
    degrees,
    undirected_links,
)
from linkcast.operators.ordering import running_totals
from linkcast.operators.skew import HotKeys
from linkcast.sources.scratch import materialize

_AUDIT_COLUMNS = (
    "edge_rows",
    "null_end_rows",
    "self_loop_rows",
    "edge_rows - null_end_rows - distinct_edges AS repeated_edge_rows",
    "reciprocal_pairs",
    "edge_rows - null_end_rows - declared_rows AS dangling_rows",
    "vertices",
    "null_id_rows",
    "repeated_ids",
    "isolated_vertices",
)


def audit_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row counting the raw data quality issues that affect scores or drop edges."""
    graph = Neighborhoods(edges)
    edge_stats = edges.select(
        count("*").alias("edge_rows"),
        count_if(~has_both_endpoints()).alias("null_end_rows"),
    )
    link_stats = graph.links.selectExpr(
        "sum(IF(src = dst, forward, 0)) AS self_loop_rows",
        "count_if(forward > 0) + count_if(backward > 0 AND src != dst) AS distinct_edges",
        "count_if(forward > 0 AND backward > 0 AND src != dst) AS reciprocal_pairs",
    )
    declared_link_stats = between(graph.links, vertices, graph.hot).selectExpr(
        "sum(IF(src = dst, forward, forward + backward)) AS declared_rows"
    )
    id_counts = vertices.groupBy("id").count().join(graph.vertices, "id", "left")
    vertex_stats = id_counts.selectExpr(
        "count(id) AS vertices",
        "sum(IF(id IS NULL, count, 0)) AS null_id_rows",
        "count_if(id IS NOT NULL AND count > 1) AS repeated_ids",
        "count_if(id IS NOT NULL AND degree IS NULL) AS isolated_vertices",
    )
    stats = union_by_name(edge_stats, link_stats, declared_link_stats, vertex_stats)
    return stats.agg(*map(total, stats.columns)).selectExpr(*_AUDIT_COLUMNS)


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return ``vertices``, ``share_at_least`` and ``neighbor_pairs`` per neighbour count ``k``."""
    grouped = degrees(edges).groupBy(col("neighbor_count").alias("k"))
    histogram = materialize(grouped.agg(count("*").alias("vertices")))
    total_vertices = histogram.select(F.sum("vertices")).scalar()
    return running_totals(histogram, {"vertices": F.sum}, [desc("k")]).select(
        "k",
        "vertices",
        (col("running_vertices") / total_vertices).alias("share_at_least"),
        expr("vertices * k * (k - 1) DIV 2 AS neighbor_pairs"),
    )


def possible_link_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the links each vertex could still form, as ``id, unlinked, unreturned``.

    ``unlinked`` counts the vertices with no edge to or from it. ``unreturned`` counts those whose
    edge to it is not reciprocated.
    """
    ids = materialize(distinct_ids(vertices))
    links = between(
        undirected_links(edges.filter(has_distinct_endpoints())),
        ids,
        HotKeys.of(edges, *ENDPOINT_COLUMNS),
    )
    max_neighbors = ids.select(count("*") - 1).scalar()
    return (
        union_by_name(ids, to_adjacency(links))
        .groupBy("id")
        .agg(
            count("outgoing").alias("linked"),
            expr("count_if(outgoing = 0) AS unreturned"),
        )
        .select("id", (max_neighbors - col("linked")).alias("unlinked"), "unreturned")
    )
