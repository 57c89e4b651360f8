"""Triangle-based metrics for vertices and existing links. Self-loops are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, try_divide

from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    has_distinct_endpoints,
    canonical_pair,
)
from linkcast.operators.frames import union_by_name, total
from linkcast.operators.indexing import VertexEncoding
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.skew import HotKeys
from linkcast.sources.scratch import materialize


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Compute the local clustering coefficient of each vertex.

    Return ``id, neighbor_count, triangles`` and ``clustering``, the fraction of neighbour pairs
    that are linked.
    """
    vertices, links = _encode_graph(edges)
    triangle_vertices = _enumerate_triangles(vertices, links).selectExpr(
        "explode(array(a, b, c)) AS id", "1L AS triangles"
    )
    num_neighbor_pairs = expr("double(neighbor_count) * (neighbor_count - 1) / 2")
    return (
        union_by_name(vertices, triangle_vertices.groupBy("id").agg(total("triangles")))
        .groupBy("id")
        .agg(F.max("name").alias("name"), total("neighbor_count"), total("triangles"))
        .selectExpr("name AS id", "neighbor_count", "triangles")
        .withColumn("clustering", try_divide("triangles", num_neighbor_pairs))
    )


def score_existing_links(edges: DataFrame) -> DataFrame:
    """Return ``src < dst, cn, overlap, local_bridge`` for every link.

    ``overlap`` is the fraction of the endpoints' other neighbours that they share. A local bridge
    connects two vertices that both have other neighbours but share none.
    """
    vertices, links = _encode_graph(edges)
    links = materialize(links)
    triangle_edges = _enumerate_triangles(vertices, links).selectExpr(
        "stack(3, a, b, a, c, b, c) AS (src, dst)"
    )
    triangle_counts = triangle_edges.groupBy(*canonical_pair()).agg(
        count("*").alias("cn")
    )
    return (
        links.join(triangle_counts, list(ENDPOINT_COLUMNS), "left")
        .fillna(0, ["cn"])
        .selectExpr(
            *(f"{endpoint}_name AS {endpoint}" for endpoint in ENDPOINT_COLUMNS),
            "cn",
            "try_divide(cn, src_k + dst_k - 2 - cn) AS overlap",
            "cn = 0 AND src_k > 1 AND dst_k > 1 AS local_bridge",
        )
    )


def _encode_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return vertices and links keyed by numeric ids.

    Links also include each endpoint's original id (``_name``) and neighbour count (``_k``).
    """
    graph = Neighborhoods(edges.filter(has_distinct_endpoints()))
    vertices = VertexEncoding(graph.vertices).vertices
    links = graph.links.selectExpr(
        *(f"{endpoint} AS {endpoint}_name" for endpoint in ENDPOINT_COLUMNS)
    )
    for endpoint in ENDPOINT_COLUMNS:
        vertex_exprs = (
            f"name AS {endpoint}_name",
            f"id AS {endpoint}",
            f"neighbor_count AS {endpoint}_k",
        )
        links = graph.hot.lookup(
            links, vertices.selectExpr(*vertex_exprs), f"{endpoint}_name"
        )
    return vertices, links


def _enumerate_triangles(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Return the numeric vertex ids ``a, b, c`` of each triangle exactly once.

    Links are oriented from the lower-degree to the higher-degree endpoint. With m links, no
    adjacency list is then longer than sqrt(2m), and a hub's list is nearly empty.
    """
    oriented_links = links.selectExpr(
        "IF(src_k <= dst_k, src, dst) AS id", "IF(src_k <= dst_k, dst, src) AS nbr"
    )
    adjacency_lists = materialize(
        oriented_links.groupBy("id").agg(collect_list("nbr").alias("above"))
    )
    candidate_edges = adjacency_lists.filter("size(above) > 1").selectExpr(
        "id AS a", "explode(above) AS b", "above AS above_a"
    )
    hot_keys = HotKeys.from_counts(vertices, "id", "neighbor_count")
    joined = hot_keys.lookup(
        candidate_edges, adjacency_lists.withColumnRenamed("id", "b"), "b"
    )
    return joined.selectExpr("a", "b", "explode(array_intersect(above_a, above)) AS c")
