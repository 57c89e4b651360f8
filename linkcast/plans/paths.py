"""Jobs that run multi-hop algorithms on the main graph."""

from pyspark.sql import DataFrame, SparkSession

from linkcast.algorithms import communities, components, walks
from linkcast.algorithms.pagerank import pagerank as rank_vertices
from linkcast.operators.refined_scores import community_scores, distinct_pairs
from linkcast.plans.inputs import (
    load_main_graph,
    load_declared_graph,
    load_graph_and_pairs,
    load_graph_and_watchlist,
)
from linkcast.plans.sql_parts import (
    DECLARED_VERTICES_CTE,
    GRAPH_CTE,
    SCORED_DISTINCT_PAIRS_CTE,
)

_FOCUSES_CTE = (
    "focuses AS (SELECT id FROM sizes WHERE id IN (SELECT id FROM watchlist))"
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components, across which neighbor-based scores cannot predict links."""
    vertices, edges = load_declared_graph(spark, data_dir)
    return components.connected_components(edges, vertices)


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {DECLARED_VERTICES_CTE},
smallest(id, component) USING KEY (id) AS (
    SELECT id, id FROM (SELECT id FROM sizes UNION FROM declared)
    UNION ALL
    SELECT a.nbr, min(s.component) FROM smallest s
    JOIN adjacency a ON a.id = s.id JOIN recurring.smallest known ON known.id = a.nbr
    WHERE s.component < known.component GROUP BY a.nbr
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM smallest"""


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from each watchlist vertex to every reachable vertex."""
    return walks.hop_distances(*load_graph_and_watchlist(spark, data_dir))


HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {_FOCUSES_CTE},
reached(focus, id, hops) USING KEY (focus, id) AS (
    SELECT id, id, 0 FROM focuses
    UNION ALL
    SELECT DISTINCT r.focus, a.nbr, r.hops + 1 FROM reached r JOIN adjacency a ON a.id = r.id
    ANTI JOIN recurring.reached known ON known.focus = r.focus AND known.id = a.nbr
)
SELECT * FROM reached"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the directed graph, as a prior for which vertices attract links."""
    return rank_vertices(load_main_graph(spark, data_dir))


def rooted_pagerank_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each watchlist vertex's candidate links with a ten-step random walk with restart."""
    return walks.rooted_pagerank(*load_graph_and_watchlist(spark, data_dir))


ROOTED_PAGERANK_LINKS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {_FOCUSES_CTE},
unbroken(focus, candidate, steps, chance) AS (
    SELECT id, id, 0, 1e0 FROM focuses
    UNION ALL
    SELECT focus, nbr, steps + 1, sum(0.85e0 * chance / k)
    FROM unbroken JOIN adjacency ON id = candidate JOIN sizes USING (id)
    WHERE steps < 10 GROUP BY focus, nbr, steps
)
SELECT focus, candidate, sum(chance * CASE steps WHEN 10 THEN 1 ELSE 0.15e0 END) AS score
FROM unbroken ANTI JOIN adjacency ON id = focus AND nbr = candidate
WHERE candidate <> focus GROUP BY ALL"""


def katz_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each watchlist vertex's candidate links by Katz index, using walks up to length 5."""
    return walks.katz_scores(*load_graph_and_watchlist(spark, data_dir))


KATZ_LINKS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {_FOCUSES_CTE},
counted(focus, candidate, steps, walks) AS (
    SELECT id, id, 0, 1::HUGEINT FROM focuses
    UNION ALL
    SELECT focus, nbr, steps + 1, sum(walks) FROM counted JOIN adjacency ON id = candidate
    WHERE steps < 5 GROUP BY focus, nbr, steps
)
SELECT focus, candidate, sum(pow(0.005e0, steps) * walks) AS katz
FROM counted ANTI JOIN adjacency ON id = focus AND nbr = candidate
WHERE candidate <> focus GROUP BY ALL"""


def community_link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate pair's community labels and within-community common neighbor count."""
    graph, pairs = load_graph_and_pairs(spark, data_dir)
    return community_scores(
        graph, distinct_pairs(pairs), communities.label_propagation(graph)
    )


_LABEL_PROPAGATION_STEP = """
labels{next} AS (
    SELECT nbr AS id, label FROM voters JOIN labels{last} USING (id) GROUP BY nbr, label
    QUALIFY row_number() OVER (PARTITION BY nbr ORDER BY count(*) DESC, label) = 1
)"""

COMMUNITY_LINK_SCORES_SQL = f"""
WITH {SCORED_DISTINCT_PAIRS_CTE},
voters AS (FROM adjacency UNION SELECT id, id FROM sizes),
labels0 AS (SELECT id, id AS label FROM sizes),
{",".join(_LABEL_PROPAGATION_STEP.format(last=step, next=step + 1) for step in range(5))}
SELECT src, dst, a.label AS src_community, b.label AS dst_community, count(nbr) AS cn,
    count(*) FILTER (z.label = a.label AND z.label = b.label) AS cn_within
FROM pairs LEFT JOIN common USING (src, dst) LEFT JOIN labels5 z ON z.id = nbr
LEFT JOIN labels5 a ON a.id = src LEFT JOIN labels5 b ON b.id = dst GROUP BY ALL"""
