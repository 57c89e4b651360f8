"""Loaders for the input tables shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from linkcast.functions.events import is_add_with_endpoints
from linkcast.operators.neighborhoods import Neighborhoods, TableNeighborhoods
from linkcast.sources.tables import fingerprint, read_table
from linkcast.stores.stored_graph import StoredGraph

NETWORK_KEY = ("network_id",)


def load_main_graph(spark: SparkSession, data_dir: str) -> Neighborhoods:
    """Load the neighborhoods of the main graph from ``graph_edges``."""
    return TableNeighborhoods(read_table(spark, data_dir, "graph_edges"))


def stored_graph(spark: SparkSession, data_dir: str, folder: str) -> StoredGraph:
    """Return the bucketed, sorted main graph, writing it to ``folder`` if not already present."""
    source_id = f"bucketed-{fingerprint(spark, data_dir, 'graph_edges')}"
    return StoredGraph.save(load_main_graph(spark, data_dir), folder, source_id)


def load_declared_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw ``graph_vertices`` and ``graph_edges`` tables."""
    return read_table(spark, data_dir, "graph_vertices"), read_table(
        spark, data_dir, "graph_edges"
    )


def load_graph_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[Neighborhoods, DataFrame]:
    """Load the main graph and the ``candidate_pairs`` to score against it."""
    return load_main_graph(spark, data_dir), read_table(
        spark, data_dir, "candidate_pairs"
    )


def load_graph_and_watchlist(
    spark: SparkSession, data_dir: str
) -> tuple[Neighborhoods, DataFrame]:
    """Load the main graph and its ``watchlist`` of focus vertices."""
    return load_main_graph(spark, data_dir), read_table(spark, data_dir, "watchlist")


def networks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the vertices and edges of the small networks."""
    vertices = read_table(spark, data_dir, "network_vertices")
    return vertices, read_table(spark, data_dir, "network_edges")


def load_added_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the add events from ``link_events``, including duplicate deliveries."""
    return read_table(spark, data_dir, "link_events").filter(is_add_with_endpoints())
