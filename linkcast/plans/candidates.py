"""Jobs that generate candidate pairs for link prediction."""

from pyspark.sql import DataFrame, SparkSession

from linkcast.operators import candidates
from linkcast.operators.two_hop import TwoHop
from linkcast.plans.inputs import (
    NETWORK_KEY,
    load_main_graph,
    load_declared_graph,
    networks,
)
from linkcast.plans.sql_parts import (
    DECLARED_VERTICES_CTE,
    GRAPH_CTE,
    NETWORK_PAIRS_CTE,
    build_candidates_cte,
)
from linkcast.sources.tables import read_table


def ordered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ordered pair of distinct vertices in each small network."""
    return candidates.ordered_pairs(
        read_table(spark, data_dir, "network_vertices"), NETWORK_KEY
    )


ORDERED_PAIRS_SQL = f"WITH {NETWORK_PAIRS_CTE} SELECT * FROM all_pairs"


def directed_non_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed edges missing from each small network."""
    return candidates.directed_non_edges(*networks(spark, data_dir), NETWORK_KEY)


DIRECTED_NON_EDGES_SQL = f"WITH {NETWORK_PAIRS_CTE} SELECT * FROM non_edges"


def mutual_non_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in each small network with no edge in either direction."""
    return candidates.mutual_non_edges(*networks(spark, data_dir), NETWORK_KEY)


MUTUAL_NON_EDGES_SQL = f"""
WITH {NETWORK_PAIRS_CTE}
SELECT * FROM all_pairs WHERE src < dst EXCEPT SELECT * FROM network_adjacency"""


def possible_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each small network's unlinked pairs and the reverse of its one-way edges."""
    return candidates.possible_links(*networks(spark, data_dir), NETWORK_KEY)


POSSIBLE_LINKS_SQL = f"WITH {NETWORK_PAIRS_CTE} SELECT * FROM possible"


def missing_reciprocals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reverse of every one-way edge between declared vertices of the main graph."""
    return candidates.missing_reciprocals(*load_declared_graph(spark, data_dir))


MISSING_RECIPROCALS_SQL = f"""
WITH {DECLARED_VERTICES_CTE}
SELECT e.dst AS src, e.src AS dst FROM graph_edges e
WHERE e.src IN (SELECT id FROM declared) AND e.dst IN (SELECT id FROM declared)
EXCEPT SELECT src, dst FROM graph_edges"""


def incident_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs incident to each watchlist vertex."""
    pairs = read_table(spark, data_dir, "candidate_pairs")
    return candidates.incident_pairs(pairs, read_table(spark, data_dir, "watchlist"))


INCIDENT_PAIRS_SQL = """
SELECT id AS focus, src, dst
FROM (SELECT DISTINCT id FROM watchlist) JOIN candidate_pairs ON id = src OR id = dst"""


def potential_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist vertex's candidate pairs that are not yet linked."""
    table_names = ("candidate_pairs", "graph_edges", "watchlist")
    return candidates.potential_links(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


POTENTIAL_LINKS_SQL = f"""
WITH {GRAPH_CTE}
SELECT DISTINCT focus, least(p.src, p.dst) AS src, greatest(p.src, p.dst) AS dst
FROM ({INCIDENT_PAIRS_SQL}) p ANTI JOIN adjacency ON id = p.src AND nbr = p.dst
WHERE p.src IS NOT NULL AND p.dst IS NOT NULL"""


def two_hop_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unlinked pairs in the main graph that share at least three neighbours."""
    return TwoHop(load_main_graph(spark, data_dir)).unlinked_pairs(
        3, ["cn", "adamic_adar"]
    )


TWO_HOP_CANDIDATES_SQL = f"""
WITH {GRAPH_CTE}, {build_candidates_cte("sizes")}
SELECT id AS src, candidate AS dst, cn, adamic_adar FROM candidates
WHERE id < candidate AND cn >= 3"""
