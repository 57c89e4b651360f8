"""Numeric vertex ids: dense indexes for other tools, and temporary ids to speed up heavy jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from linkcast.functions.pairs import ENDPOINT_COLUMNS, has_both_endpoints
from linkcast.operators.frames import column_named, require_columns
from linkcast.operators.graph import PropertyGraph, distinct_ids
from linkcast.operators.ordering import number_rows
from linkcast.operators.skew import HotKeys
from linkcast.sources.scratch import materialize


def vertex_index(vertices: DataFrame, start: int = 0) -> DataFrame:
    """Return ``id, vid``, numbering the sorted distinct ids consecutively from ``start``."""
    return number_rows(distinct_ids(vertices), "vid", ["id"], start=start)


def encode_edges(edges: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``srcvid`` and ``dstvid``, dropping edges with an endpoint missing from the index."""
    require_columns(edges, "edges", *ENDPOINT_COLUMNS)
    triplets = PropertyGraph(
        index.select("id", "vid"), edges.filter(has_both_endpoints())
    ).triplets()
    edge_columns = map(column_named, edges.columns)
    return triplets.select(
        col("src_vid").alias("srcvid"), *edge_columns, col("dst_vid").alias("dstvid")
    )


def indexed_graph(edges: DataFrame, index: DataFrame) -> PropertyGraph:
    """Return the graph keyed by numeric ids. Vertices keep their original id as ``node``."""
    attributes = [
        column_named(name) for name in edges.columns if name not in ENDPOINT_COLUMNS
    ]
    endpoints = [col(f"{endpoint}vid").alias(endpoint) for endpoint in ENDPOINT_COLUMNS]
    return PropertyGraph(
        index.selectExpr("vid AS id", "id AS node"),
        encode_edges(edges, index).select(*endpoints, *attributes),
    )


def vertex_dictionary(encoded_edges: DataFrame) -> DataFrame:
    """Return the original and numeric id of each distinct endpoint as ``src, srcvid``."""
    require_columns(
        encoded_edges, "encoded edges", *ENDPOINT_COLUMNS, "srcvid", "dstvid"
    )
    return encoded_edges.selectExpr(
        "stack(2, src, srcvid, dst, dstvid) AS (src, srcvid)"
    ).distinct()


class VertexEncoding:
    """Order-preserving numeric surrogate keys for vertex ids, valid within a single job.

    The keys need not be consecutive, so assigning them takes only one sort. In ``vertices``, ``id``
    is the surrogate key and ``name`` is the original id.
    """

    def __init__(self, vertices: DataFrame):
        sorted_vertices = vertices.orderBy("id").withColumnRenamed("id", "name")
        self.vertices = materialize(
            sorted_vertices.withColumn("id", monotonically_increasing_id())
        )

    def to_numbers(self, df: DataFrame, hot: HotKeys, *columns: str) -> DataFrame:
        """Encode the ids in ``columns`` as surrogate keys, dropping rows with an unknown id."""
        return _map_id_columns(df, self.vertices.select("name", "id"), hot, columns)

    def to_names(self, df: DataFrame, hot: HotKeys, *columns: str) -> DataFrame:
        """Decode the surrogate keys in ``columns`` back to the original ids."""
        return _map_id_columns(df, self.vertices.select("id", "name"), hot, columns)


def _map_id_columns(
    df: DataFrame, id_mapping: DataFrame, hot: HotKeys, columns: Sequence[str]
) -> DataFrame:
    for column in columns:
        joined = hot.lookup(df, id_mapping.toDF(column, "_translated"), column)
        df = joined.withColumn(column, col("_translated")).select(*df.columns)
    return df
