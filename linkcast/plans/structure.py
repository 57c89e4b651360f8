"""Jobs that profile the main graph: data quality, structure and vertex similarity."""

from pyspark.sql import DataFrame, SparkSession

from linkcast.algorithms import cores
from linkcast.operators import profiling, similarity, triangles
from linkcast.plans.inputs import load_main_graph, load_declared_graph
from linkcast.plans.sql_parts import (
    DECLARED_VERTICES_CTE,
    GRAPH_CTE,
    LOOP_FREE_GRAPH_CTE,
    build_scores_cte,
)
from linkcast.sources.tables import read_table

_SCORED_LINKS_CTE = f"""{LOOP_FREE_GRAPH_CTE},
links AS (SELECT id AS src, nbr AS dst FROM adjacency), {build_scores_cte("links")}"""


def graph_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the graph tables that affect scores or cause dropped edges."""
    return profiling.audit_graph(*load_declared_graph(spark, data_dir))


GRAPH_AUDIT_SQL = f"""
WITH {GRAPH_CTE}, {DECLARED_VERTICES_CTE}, arcs AS (SELECT DISTINCT src, dst FROM edges)
SELECT
    (SELECT count(*) FROM graph_edges) AS edge_rows,
    (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS null_end_rows,
    (SELECT count(*) FROM edges WHERE src = dst) AS self_loop_rows,
    (SELECT count(*) FROM edges) - (SELECT count(*) FROM arcs) AS repeated_edge_rows,
    (SELECT count(*) FROM arcs a JOIN arcs b ON a.src = b.dst AND a.dst = b.src
        WHERE a.src < a.dst) AS reciprocal_pairs,
    (SELECT count(*) FROM edges
        WHERE src NOT IN (FROM declared) OR dst NOT IN (FROM declared)) AS dangling_rows,
    (SELECT count(*) FROM declared) AS vertices,
    (SELECT count(*) FROM graph_vertices WHERE id IS NULL) AS null_id_rows,
    (SELECT count(id) FROM (SELECT id FROM graph_vertices GROUP BY id HAVING count(*) > 1))
        AS repeated_ids,
    (SELECT count(*) FROM declared ANTI JOIN sizes USING (id)) AS isolated_vertices"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of neighbour counts and the number of two-hop pairs per count."""
    return profiling.degree_distribution(read_table(spark, data_dir, "graph_edges"))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {GRAPH_CTE}
SELECT k, count(*) AS vertices,
    sum(count(*)) OVER (ORDER BY k DESC) / sum(count(*)) OVER () AS share_at_least,
    count(*) * k * (k - 1) // 2 AS neighbor_pairs
FROM sizes GROUP BY k"""


def possible_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each declared vertex's potential links, for graphs too large to enumerate them."""
    return profiling.possible_link_counts(*load_declared_graph(spark, data_dir))


POSSIBLE_LINK_COUNTS_SQL = f"""
WITH {LOOP_FREE_GRAPH_CTE}, {DECLARED_VERTICES_CTE},
links AS (
    SELECT id, nbr, (id, nbr) NOT IN (SELECT (src, dst) FROM edges) AS one_way
    FROM adjacency WHERE nbr IN (FROM declared)
)
SELECT id, (SELECT count(*) FROM declared) - 1 - count(nbr) AS unlinked,
    count(*) FILTER (one_way) AS unreturned
FROM declared LEFT JOIN links USING (id) GROUP BY id"""


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each vertex."""
    return triangles.clustering_coefficients(read_table(spark, data_dir, "graph_edges"))


CLUSTERING_COEFFICIENTS_SQL = f"""
WITH {_SCORED_LINKS_CTE}
SELECT src AS id, src_k AS neighbor_count, sum(cn)::BIGINT // 2 AS triangles,
    sum(cn) / nullif(src_k * (src_k - 1), 0) AS clustering
FROM scored GROUP BY src, src_k"""


def score_existing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the embeddedness of each existing link to detect spurious links and local bridges."""
    return triangles.score_existing_links(read_table(spark, data_dir, "graph_edges"))


SCORE_EXISTING_LINKS_SQL = f"""
WITH {_SCORED_LINKS_CTE}
SELECT src, dst, cn, cn / nullif(src_k + dst_k - 2 - cn, 0) AS overlap,
    cn = 0 AND src_k > 1 AND dst_k > 1 AS local_bridge
FROM scored WHERE src < dst"""


def similar_vertex_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs with two or more common neighbours and Jaccard similarity of at least 0.5."""
    graph = load_main_graph(spark, data_dir)
    return graph.with_linked(
        similarity.find_similar_pairs(graph, min_jaccard=0.5, min_shared=2)
    )


OVERLAPS_CTE = f"""{GRAPH_CTE},
shared AS (
    SELECT a.nbr AS src, b.nbr AS dst, count(*) AS cn
    FROM adjacency a JOIN adjacency b USING (id) WHERE a.nbr < b.nbr GROUP BY ALL
),
overlapping AS (
    SELECT src, dst, cn, cn / (u.k + v.k - cn) AS jaccard, least(u.k, v.k) AS smaller
    FROM shared JOIN sizes u ON u.id = src JOIN sizes v ON v.id = dst
)"""

SIMILAR_VERTEX_PAIRS_SQL = f"""
WITH {OVERLAPS_CTE}
SELECT src, dst, cn, jaccard, id IS NOT NULL AS linked
FROM overlapping LEFT JOIN adjacency ON id = src AND nbr = dst WHERE cn >= 2 AND jaccard >= 0.5"""


def twin_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vertices with identical neighbourhoods, which may be duplicate accounts."""
    return similarity.find_twin_vertices(read_table(spark, data_dir, "graph_edges"))


TWIN_VERTICES_SQL = f"""
WITH {GRAPH_CTE}
SELECT id, min(id) OVER twins AS group_id, count(*) OVER twins AS group_size,
    len(members) AS neighbor_count
FROM (SELECT id, list(nbr ORDER BY nbr) AS members FROM adjacency GROUP BY id)
WINDOW twins AS (PARTITION BY members) QUALIFY group_size >= 2"""


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's k-core number, to help choose which peripheral vertices to prune."""
    return cores.core_numbers(read_table(spark, data_dir, "graph_edges"))
