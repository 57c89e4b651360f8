"""Link scores for tables that hold many separate graphs, identified by ``scope`` columns.

The results include every two-hop pair, so enumerating all walks costs no more than writing the
output. Each vertex accounts for a negligible share of the output, and its walks are split up by a
tiled join. Joins use a merge hint, because repeated ids make these tables look small enough to
broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from linkcast.functions.measures import (
    resolve_measure,
    neighbor_weights,
    get_required_sums,
)
from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.candidates import possible_links
from linkcast.operators.frames import total
from linkcast.operators.neighborhoods import (
    to_adjacency,
    canonical_pairs,
    compute_degrees,
    undirected_links,
)
from linkcast.operators.ordering import number_rows_with_skew
from linkcast.operators.skew import HotKeys, Split, salted_join, tiled_join
from linkcast.sources.scratch import materialize


def rank_possible_links(
    vertices: DataFrame,
    edges: DataFrame,
    scope: Sequence[str],
    measures: Sequence[str],
    by: str,
) -> DataFrame:
    """Score every possible link and add its ``link_rank`` within its graph by measure ``by``."""
    resolved_measures = [resolve_measure(measure) for measure in measures]
    sum_cols = get_required_sums(resolved_measures)
    adjacency = to_adjacency(materialize(undirected_links(edges, scope)))
    degrees = materialize(compute_degrees(adjacency, scope))
    pairs = possible_links(vertices, edges, scope).join(
        _aggregate_shared_neighbors(adjacency, degrees, scope, sum_cols).hint("merge"),
        [*scope, *ENDPOINT_COLUMNS],
        "left",
    )
    # Each vertex of a large graph appears in many pairs, which skews the degree joins.
    hot_scopes = HotKeys.of(vertices, scope[0]) if scope else HotKeys()
    for endpoint, other in (ENDPOINT_COLUMNS, reversed(ENDPOINT_COLUMNS)):
        endpoint_degrees = degrees.selectExpr(
            *scope, f"id AS {endpoint}", f"neighbor_count AS {endpoint}_k"
        ).hint("merge")
        pairs = salted_join(
            pairs,
            endpoint_degrees,
            [*scope, endpoint],
            hot_scopes.split(*scope[:1], by=other),
            "left",
        )
    filled = pairs.fillna(0, [*sum_cols, "src_k", "dst_k"])
    scored = filled.select(
        *scope, *ENDPOINT_COLUMNS, *(measure.column() for measure in resolved_measures)
    )
    sort_order = [resolve_measure(by).comparable().desc_nulls_last(), *ENDPOINT_COLUMNS]
    return number_rows_with_skew(scored, "link_rank", sort_order, scope, hot_scopes)


def score_layers(edges: DataFrame, scope: Sequence[str], layer_col: str) -> DataFrame:
    """Predict links for each value of ``layer_col``, using only that layer's edges.

    Return a row with ``cn`` for each pair (``src < dst``) that shares a neighbour in a layer and
    is unlinked in it. ``linked_otherwise`` indicates whether any other edge connects the pair.
    """
    layer_keys = [*scope, layer_col]
    links = materialize(
        undirected_links(edges.filter(col(layer_col).isNotNull()), layer_keys)
    )
    adjacency = to_adjacency(links)
    all_links = canonical_pairs(edges, scope).withColumn("linked_otherwise", lit(True))
    return (
        _aggregate_shared_neighbors(
            adjacency,
            materialize(compute_degrees(adjacency, layer_keys)),
            layer_keys,
            ["cn"],
        )
        .filter("src < dst")
        .join(links.hint("merge"), [*layer_keys, *ENDPOINT_COLUMNS], "left_anti")
        .join(all_links.hint("merge"), [*scope, *ENDPOINT_COLUMNS], "left")
        .fillna(False, ["linked_otherwise"])
        .select(*layer_keys, *ENDPOINT_COLUMNS, "cn", "linked_otherwise")
    )


def _aggregate_shared_neighbors(
    adjacency: DataFrame,
    degrees: DataFrame,
    scope: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Sum the weights of shared neighbours for each ordered pair that has at least one."""
    hub_split = HotKeys.from_counts(degrees, "id", "neighbor_count").split(
        "id", by="nbr"
    )
    with_degrees = salted_join(
        adjacency, degrees.hint("merge"), [*scope, "id"], hub_split
    )
    join_keys = [*scope, "id", "neighbor_count"]
    first_hop = with_degrees.select(
        *join_keys, col("nbr").alias("src"), *neighbor_weights(sum_cols)
    )
    second_hop = with_degrees.select(*join_keys, col("nbr").alias("dst"))
    splits = [
        Split.sized(with_degrees.sparkSession, col("neighbor_count"), by=endpoint)
        for endpoint in ENDPOINT_COLUMNS
    ]
    return (
        tiled_join(first_hop, second_hop, join_keys, *splits)
        .groupBy(*scope, *ENDPOINT_COLUMNS)
        .agg(*map(total, sum_cols))
    )
