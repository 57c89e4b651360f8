"""Jobs that may return approximate results to reduce cost."""

from pyspark.sql import DataFrame, SparkSession

from linkcast.functions.measures import POOLED_SCORES
from linkcast.functions.pairs import has_distinct_endpoints
from linkcast.operators import estimates
from linkcast.operators.refined_scores import distinct_pairs
from linkcast.operators.scoring import score_pairs
from linkcast.operators.similarity import find_similar_pairs
from linkcast.operators.two_hop import TwoHop
from linkcast.plans.inputs import load_main_graph, load_graph_and_pairs
from linkcast.plans.structure import OVERLAPS_CTE
from linkcast.settings import hub_neighbor_threshold
from linkcast.sources.tables import read_table


def approx_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vertex's neighbour count to detect hubs before scoring."""
    return estimates.estimate_neighbor_counts(
        read_table(spark, data_dir, "graph_edges")
    )


def approx_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate pair's Jaccard coefficient from fixed-size neighbourhood sketches."""
    pairs = distinct_pairs(read_table(spark, data_dir, "candidate_pairs"))
    return estimates.estimate_jaccard(read_table(spark, data_dir, "graph_edges"), pairs)


def approx_similar_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertex pairs with at least three neighbours each and Jaccard similarity of 0.6 or more.

    At this threshold, prefix filtering compares fewer pairs than hashing would and has no false
    negatives.
    """
    return find_similar_pairs(
        load_main_graph(spark, data_dir), min_jaccard=0.6, min_neighbors=3
    ).drop("cn")


APPROX_SIMILAR_VERTICES_SQL = f"""
WITH {OVERLAPS_CTE} SELECT src, dst, jaccard FROM overlapping WHERE smaller >= 3 AND jaccard >= 0.6e0"""


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each vertex's candidate pool: the vertices within two hops of it."""
    return estimates.estimate_two_hop_reach(load_main_graph(spark, data_dir))


def approx_top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 new links per vertex by Adamic-Adar, with exact scores."""
    graph = load_main_graph(spark, data_dir)
    return estimates.near_best_links(
        graph, "adamic_adar", limit=10, hub_size=hub_neighbor_threshold(spark)
    )


def approx_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many unlinked pairs share 1, 2, 3 and 5 neighbours, to size a run in advance."""
    return estimates.estimate_candidate_counts(
        TwoHop(load_main_graph(spark, data_dir)), [1, 2, 3, 5]
    )


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the pooled scores for candidate pairs that share a neighbour."""
    graph, pairs = load_graph_and_pairs(spark, data_dir)
    scored = score_pairs(
        graph, pairs.filter(has_distinct_endpoints()), POOLED_SCORES
    ).filter("cn > 0")
    return estimates.estimate_cutoffs(scored, POOLED_SCORES, percents=[50, 90, 99])
