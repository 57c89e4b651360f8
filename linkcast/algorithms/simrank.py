"""SimRank (Jeh and Widom, 2002): two vertices are similar if their neighbours are similar."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    scope_endpoints,
    canonical_pair,
    unscope_endpoints,
)
from linkcast.operators.frames import union_by_name
from linkcast.operators.neighborhoods import Neighborhoods, canonical_pairs
from linkcast.operators.skew import HotKeys, tiled_join
from linkcast.settings import shuffle_partitions
from linkcast.sources.scratch import materialize

# The similarity matrix for this many vertices takes 32 MB.
MAX_MATRIX_VERTICES = 2048


def simrank(
    edges: DataFrame,
    scope: str,
    decay: float = 0.8,
    iterations: int = 5,
    max_matrix_vertices: int = MAX_MATRIX_VERTICES,
) -> DataFrame:
    """Return ``scope, src, dst, simrank`` (``src < dst``) for unlinked pairs with a positive score.

    Each value of ``scope`` defines a separate graph, and the output is quadratic in that graph's
    size. Graphs with at most ``max_matrix_vertices`` vertices are solved with dense matrices, and
    larger ones with joins.
    """
    links = materialize(canonical_pairs(edges, [scope]))
    vertex_counts = (
        links.select(scope, explode_endpoints()).distinct().groupBy(scope).count()
    )
    large_scopes = materialize(vertex_counts.filter(col("count") > max_matrix_vertices))
    if large_scopes.isEmpty():
        return _simrank_by_matrices(links, scope, decay, iterations)
    hot_keys = HotKeys.of(links, scope)
    return union_by_name(
        _simrank_by_matrices(
            hot_keys.lookup(links, large_scopes, scope, how="left_anti"),
            scope,
            decay,
            iterations,
        ),
        _simrank_by_joins(
            hot_keys.lookup(links, large_scopes, scope, how="left_semi"),
            scope,
            decay,
            iterations,
        ),
    )


def _simrank_by_matrices(
    links: DataFrame, scope: str, decay: float, iterations: int
) -> DataFrame:
    def compute_simrank(graph: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            graph["src"].chunks + graph["dst"].chunks
        ).dictionary_encode()
        ids, (src_indices, dst_indices) = (
            endpoints.dictionary,
            endpoints.indices.to_numpy().reshape(2, -1),
        )
        adjacency = np.zeros((len(ids), len(ids)))
        adjacency[src_indices, dst_indices] = adjacency[dst_indices, src_indices] = 1
        transition = adjacency / adjacency.sum(axis=1, keepdims=True)
        similarity = np.eye(len(ids))
        for _ in range(iterations):
            similarity = decay * transition @ similarity @ transition.T
            np.fill_diagonal(similarity, 1)
        src, dst = np.nonzero(np.triu(similarity * (1 - adjacency), 1))
        pairs = {
            "src": ids.take(src),
            "dst": ids.take(dst),
            "simrank": similarity[src, dst],
        }
        return pa.table({scope: pa.repeat(graph[scope][0], len(src)), **pairs})

    schema = links.selectExpr(scope, *ENDPOINT_COLUMNS, "0D AS simrank").schema
    partitioned = links.repartition(shuffle_partitions(links.sparkSession), scope)
    scores = partitioned.groupBy(scope).applyInArrow(compute_simrank, schema)
    return scores.select(scope, *canonical_pair(), "simrank")


def _simrank_by_joins(
    links: DataFrame, scope: str, decay: float, iterations: int
) -> DataFrame:
    graph = Neighborhoods(links.select(*scope_endpoints(scope)))
    degrees = graph.vertices.withColumnRenamed("id", "nbr")
    adjacency = graph.hot.lookup(graph.adjacency, degrees, "nbr").selectExpr(
        "id AS src", "nbr", "neighbor_count"
    )

    def average_and_swap(pairs: DataFrame) -> DataFrame:
        """Average over ``src``'s neighbours, then swap endpoints so a second call covers ``dst``."""
        joined = tiled_join(
            pairs, adjacency, ["src"], split_right=graph.hot.split("src", by="nbr")
        )
        return joined.groupBy(expr("dst AS src"), expr("nbr AS dst")).agg(
            expr("sum(simrank / neighbor_count) AS simrank")
        )

    diagonal = graph.vertices.selectExpr("id AS src", "id AS dst", "1D AS simrank")
    off_diagonal = diagonal.limit(0)
    for _ in range(iterations):
        averaged = average_and_swap(
            average_and_swap(union_by_name(diagonal, off_diagonal))
        ).filter("src != dst")
        off_diagonal = materialize(
            averaged.withColumn("simrank", col("simrank") * decay)
        )
    return graph.unlinked(off_diagonal.filter("src < dst")).select(
        *unscope_endpoints(scope), "simrank"
    )
