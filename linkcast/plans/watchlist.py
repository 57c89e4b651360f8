"""Jobs that predict links for watchlist vertices."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from linkcast.functions.measures import PUBLISHED_SCORES
from linkcast.operators import focus
from linkcast.operators.table_functions import register_table_functions
from linkcast.plans.inputs import load_graph_and_watchlist
from linkcast.plans.sql_parts import (
    DECLARED_VERTICES_CTE,
    GRAPH_CTE,
    build_candidates_cte,
    build_scores_cte,
)
from linkcast.sources.tables import read_table


def _build_non_neighbors_cte(vertex_table: str) -> str:
    return f"""{GRAPH_CTE}, {DECLARED_VERTICES_CTE},
pairs AS (
    SELECT other.id AS src, focus.id AS dst FROM {vertex_table} focus, {vertex_table} other
    WHERE focus.id IN (SELECT id FROM watchlist) AND other.id <> focus.id
    EXCEPT SELECT id, nbr FROM adjacency
), {build_scores_cte("pairs")}"""


def _build_ranking_sql(score_col: str) -> str:
    return f"""
WITH {_build_non_neighbors_cte("sizes")}
SELECT *, row_number() OVER (
    PARTITION BY focus ORDER BY {score_col} DESC NULLS LAST, src, dst) AS link_rank
FROM (
    SELECT s.dst AS focus, least(s.src, s.dst) AS src, greatest(s.src, s.dst) AS dst, {score_col}
    FROM scored s
)"""


def rank_cn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each watchlist vertex's potential links by common-neighbour count."""
    return focus.rank_potential_links(*load_graph_and_watchlist(spark, data_dir), "cn")


RANK_CN_SQL = _build_ranking_sql("cn")


def rank_jc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each watchlist vertex's potential links by the pooled overlap score ``jc``."""
    return focus.rank_potential_links(*load_graph_and_watchlist(spark, data_dir), "jc")


RANK_JC_SQL = _build_ranking_sql("jc")


def rank_ra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each watchlist vertex's potential links by 1 / sum(common-neighbour degrees)."""
    return focus.rank_potential_links(*load_graph_and_watchlist(spark, data_dir), "ra")


RANK_RA_SQL = _build_ranking_sql("ra")


def rank_aa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each watchlist vertex's potential links by 1 / log(sum(common-neighbour degrees))."""
    return focus.rank_potential_links(
        *load_graph_and_watchlist(spark, data_dir), "adamic_adar_score"
    )


RANK_AA_SQL = _build_ranking_sql("adamic_adar_score")


def recommend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist vertex's top 100 new links to declared vertices, by Adamic-Adar."""
    return focus.recommend_links(
        *load_graph_and_watchlist(spark, data_dir),
        measures=["cn", *PUBLISHED_SCORES],
        by="adamic_adar",
        limit=100,
        vertices=read_table(spark, data_dir, "graph_vertices"),
    )


RECOMMEND_LINKS_SQL = f"""
WITH {_build_non_neighbors_cte("declared")}
SELECT dst AS focus, src AS candidate, cn, jaccard, resource_allocation, adamic_adar,
    row_number() OVER (PARTITION BY dst ORDER BY round(adamic_adar, 9) DESC, src) AS link_rank
FROM scored QUALIFY link_rank <= 100"""


def recommend_with_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query ``candidate_links`` in SQL for each watchlist vertex's top 100 links by Adamic-Adar."""
    (graph, watchlist), prefix = (
        load_graph_and_watchlist(spark, data_dir),
        f"job_{uuid4().hex}_",
    )
    register_table_functions(graph, ["cn", *PUBLISHED_SCORES], prefix)
    ranked_sql = f"""
        SELECT focus, found.*, row_number() OVER (
            PARTITION BY focus ORDER BY round(adamic_adar, 9) DESC, candidate) AS place
        FROM (SELECT DISTINCT id AS focus FROM {{watched}}),
            LATERAL {prefix}candidate_links(focus) found"""
    top_k_sql = f"SELECT * EXCEPT (place), bigint(place) AS link_rank FROM ({ranked_sql}) WHERE place <= 100"
    return spark.sql(top_k_sql, watched=watchlist)


RECOMMEND_WITH_TABLE_FUNCTION_SQL = f"""
WITH {GRAPH_CTE}, {build_candidates_cte("watchlist")}
SELECT id AS focus, candidate, cn, jaccard, resource_allocation, adamic_adar,
    row_number() OVER (PARTITION BY id ORDER BY round(adamic_adar, 9) DESC, candidate) AS link_rank
FROM candidates QUALIFY link_rank <= 100"""


def explain_watchlist_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist vertex's top 20 new links, with supporting common neighbours.

    Each link lists up to five common neighbours, starting with those that have the fewest
    neighbours themselves, since these are the most informative.
    """
    return focus.explain_links(
        *load_graph_and_watchlist(spark, data_dir), limit=20, reasons=5
    )


EXPLAIN_WATCHLIST_LINKS_SQL = f"""
WITH {GRAPH_CTE}, {build_candidates_cte("watchlist")},
best AS (
    SELECT id AS src, candidate AS dst, cn AS found,
        row_number() OVER (PARTITION BY id ORDER BY cn DESC, candidate) AS link_rank
    FROM candidates QUALIFY link_rank <= 20
), {build_scores_cte("best")}
SELECT src AS focus, dst AS candidate, found AS cn, link_rank, list(nbr ORDER BY k, nbr)[1:5] AS via
FROM best JOIN common USING (src, dst) JOIN sizes ON id = nbr GROUP BY ALL"""
