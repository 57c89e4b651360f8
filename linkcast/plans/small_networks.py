"""Jobs that score and evaluate links within each small network."""

from pyspark.sql import DataFrame, SparkSession

from linkcast.algorithms.simrank import simrank
from linkcast.functions.measures import POOLED_SCORES
from linkcast.operators import small_graphs
from linkcast.operators.evaluation import hidden_link_ranks
from linkcast.plans.inputs import NETWORK_KEY, networks
from linkcast.plans.sql_parts import NETWORK_PAIRS_CTE, NETWORKS_CTE
from linkcast.sources.tables import read_table


def rank_possible_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four pooled scores per possible link and rank each network by Adamic-Adar."""
    return small_graphs.rank_possible_links(
        *networks(spark, data_dir), NETWORK_KEY, POOLED_SCORES, by="adamic_adar_score"
    )


RANK_POSSIBLE_LINKS_SQL = f"""
WITH {NETWORK_PAIRS_CTE},
sums AS (
    SELECT a.network_id, a.nbr AS src, b.nbr AS dst, count(*) AS shared, sum(degree) AS degree_sum
    FROM network_adjacency a JOIN network_adjacency b USING (network_id, id)
    JOIN network_sizes USING (network_id, id) GROUP BY ALL
)
SELECT p.*, coalesce(shared, 0) AS cn,
    cn / nullif(coalesce(u.k, 0) + coalesce(v.k, 0), 0) AS jc,
    1e0 / degree_sum AS ra, 1e0 / nullif(log10(degree_sum), 0) AS adamic_adar_score,
    row_number() OVER (
        PARTITION BY p.network_id ORDER BY adamic_adar_score DESC NULLS LAST, src, dst) AS link_rank
FROM possible p LEFT JOIN sums USING (network_id, src, dst)
LEFT JOIN network_sizes u ON u.network_id = p.network_id AND u.id = p.src
LEFT JOIN network_sizes v ON v.network_id = p.network_id AND v.id = p.dst"""


def score_by_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors of unlinked pairs per network and relationship type."""
    edges = read_table(spark, data_dir, "network_edges")
    return small_graphs.score_layers(edges, NETWORK_KEY, "relationship")


SCORE_BY_RELATIONSHIP_SQL = f"""
WITH {NETWORKS_CTE},
layers AS (SELECT DISTINCT * FROM network_ends),
walks AS (
    SELECT network_id, relationship, a.nbr AS id, b.nbr, count(*) AS cn
    FROM layers a JOIN layers b USING (network_id, relationship, id)
    WHERE a.nbr < b.nbr GROUP BY network_id, relationship, a.nbr, b.nbr
)
SELECT network_id, relationship, id AS src, nbr AS dst, cn, linked IS NOT NULL AS linked_otherwise
FROM walks ANTI JOIN layers USING (network_id, relationship, id, nbr)
LEFT JOIN (SELECT *, true AS linked FROM network_adjacency) USING (network_id, id, nbr)"""


def evaluate_hidden_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a leave-one-out evaluation of the common neighbor score on each network's links."""
    return hidden_link_ranks(read_table(spark, data_dir, "network_edges"), "network_id")


EVALUATE_HIDDEN_LINKS_SQL = f"""
WITH {NETWORKS_CTE},
links AS (SELECT *, true AS linked FROM network_adjacency WHERE id <> nbr),
members AS (SELECT DISTINCT network_id, id FROM links),
walks AS (
    SELECT a.network_id, a.id, b.nbr, count(*) AS shared
    FROM links a JOIN links b ON b.network_id = a.network_id AND b.id = a.nbr GROUP BY ALL
),
pairs AS (
    SELECT network_id, id, nbr, coalesce(shared, 0) AS cn, linked IS NOT NULL AS is_trial
    FROM members JOIN (SELECT network_id, id AS nbr FROM members) USING (network_id)
    LEFT JOIN walks USING (network_id, id, nbr) LEFT JOIN links USING (network_id, id, nbr)
    WHERE id <> nbr
),
ranks AS (
    SELECT t.network_id,
        1 + count(*) FILTER (r.cn > t.cn) + count(*) FILTER (r.cn = t.cn) / 2 AS place
    FROM pairs t LEFT JOIN (SELECT * FROM pairs WHERE NOT is_trial) r USING (network_id, id)
    WHERE t.is_trial GROUP BY t.network_id, t.id, t.nbr
)
SELECT network_id, count(*) AS trials, avg(1 / place) AS mean_reciprocal_rank,
    avg((place <= 3)::INT) AS top3_share
FROM ranks GROUP BY network_id"""


def simrank_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimRank for each network's unlinked pairs, using five iterations."""
    return simrank(read_table(spark, data_dir, "network_edges"), "network_id")


_SIMRANK_STEP = """
similar{next} AS (
    SELECT * FROM similar0
    UNION ALL
    SELECT s.network_id, a.nbr, b.nbr, 0.8e0 * sum(simrank * a.share * b.share) FROM similar{last} s
    JOIN arcs a ON a.network_id = s.network_id AND a.id = s.id
    JOIN arcs b ON b.network_id = s.network_id AND b.id = s.nbr
    WHERE a.nbr <> b.nbr GROUP BY ALL
)"""

SIMRANK_LINKS_SQL = f"""
WITH {NETWORKS_CTE},
arcs AS (
    SELECT *, 1e0 / count(*) OVER (PARTITION BY network_id, nbr) AS share FROM network_adjacency
),
similar0 AS (SELECT network_id, id, id AS nbr, 1e0 AS simrank FROM network_sizes),
{",".join(_SIMRANK_STEP.format(last=step, next=step + 1) for step in range(5))}
SELECT network_id, id AS src, nbr AS dst, simrank
FROM similar5 ANTI JOIN network_adjacency USING (network_id, id, nbr) WHERE id < nbr"""
