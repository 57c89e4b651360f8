"""Generate candidate vertex pairs for link prediction.

Where a function takes a ``scope``, those columns partition the tables into separate graphs, and
pairs never span two graphs.

Many small graphs repeat the same ids, so their files are tiny relative to their row counts. Spark
estimates table size from file size and would broadcast millions of rows, so scoped joins use a
sort-merge hint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.frames import require_columns
from linkcast.operators.graph import distinct_ids
from linkcast.operators.neighborhoods import canonical_pairs, undirected_links
from linkcast.operators.skew import HotKeys, Split, salted_join, tiled_join

MAX_BROADCAST_FOCUSES = 10_000


def ordered_pairs(vertices: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return every ordered pair of distinct vertices.

    The output is quadratic in size, so this is intended for small graphs. Any larger graph is
    split into square tiles that are processed by separate tasks.
    """
    ids = distinct_ids(vertices, *scope)
    if scope:
        hot_scopes = HotKeys.of(vertices, *scope)
        splits = [
            hot_scopes.split(*scope, by=endpoint) for endpoint in ENDPOINT_COLUMNS
        ]
    else:
        num_vertices = lit(ids.count())
        splits = [
            Split.sized(ids.sparkSession, num_vertices, by=endpoint)
            for endpoint in ENDPOINT_COLUMNS
        ]
    sources, targets = (
        ids.withColumnRenamed("id", endpoint) for endpoint in ENDPOINT_COLUMNS
    )
    return tiled_join(
        sources, _merge_hint_if_scoped(targets, scope), scope, *splits
    ).filter("src != dst")


def directed_non_edges(
    vertices: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ordered pairs with no edge from ``src`` to ``dst``."""
    join_keys = [*scope, *ENDPOINT_COLUMNS]
    require_columns(edges, "edges", *join_keys)
    existing_edges = _merge_hint_if_scoped(edges.select(*join_keys).distinct(), scope)
    return ordered_pairs(vertices, scope).join(existing_edges, join_keys, "left_anti")


def mutual_non_edges(
    vertices: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the graph complement: pairs with no edge in either direction, smaller id first."""
    pairs = ordered_pairs(vertices, scope).filter("src < dst")
    links = _merge_hint_if_scoped(canonical_pairs(edges, scope), scope)
    return pairs.join(links, [*scope, *ENDPOINT_COLUMNS], "left_anti")


def unreturned(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the missing reverse edge of each one-way link in a table of undirected links."""
    return links.filter("forward = 0 OR backward = 0").selectExpr(
        *scope, "IF(forward = 0, src, dst) AS src", "IF(forward = 0, dst, src) AS dst"
    )


def between(
    pairs: DataFrame, vertices: DataFrame, hot: HotKeys, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the pairs with both endpoints in ``vertices``, salting the joins on the ``hot`` keys."""
    ids = distinct_ids(vertices, *scope)
    valid_pairs = pairs
    for endpoint in ENDPOINT_COLUMNS:
        endpoint_ids = _merge_hint_if_scoped(
            ids.withColumnRenamed("id", endpoint), scope
        )
        valid_pairs = salted_join(
            valid_pairs,
            endpoint_ids,
            [*scope, endpoint],
            hot.split(endpoint),
            "left_semi",
        )
    return valid_pairs.select(*pairs.columns)


def missing_reciprocals(
    vertices: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the reverse of every one-way edge with both endpoints in ``vertices``."""
    reversed_edges = unreturned(undirected_links(edges, scope), scope)
    return between(
        reversed_edges, vertices, HotKeys.of(edges, *ENDPOINT_COLUMNS), scope
    )


def possible_links(
    vertices: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return all candidate links: the union of mutual non-edges and missing reciprocals."""
    return mutual_non_edges(vertices, edges, scope).unionByName(
        missing_reciprocals(vertices, edges, scope)
    )


def incident_pairs(pairs: DataFrame, focuses: DataFrame) -> DataFrame:
    """Return ``focus, src, dst`` for each pair, once per ``id`` in ``focuses`` incident to it."""
    require_columns(pairs, "pairs", *ENDPOINT_COLUMNS)
    focus_ids = distinct_ids(focuses).withColumnRenamed("id", "focus")
    pairs_by_endpoint = pairs.selectExpr(
        "explode(IF(src = dst, array(src), array(src, dst))) AS focus",
        *ENDPOINT_COLUMNS,
    )
    if focuses.limit(MAX_BROADCAST_FOCUSES + 1).count() <= MAX_BROADCAST_FOCUSES:
        return pairs_by_endpoint.join(broadcast(focus_ids), "focus", "left_semi")
    return HotKeys.of(pairs, *ENDPOINT_COLUMNS).lookup(
        pairs_by_endpoint, focus_ids, "focus", how="left_semi"
    )


def potential_links(
    pairs: DataFrame, edges: DataFrame, focuses: DataFrame
) -> DataFrame:
    """Return each focus's distinct unlinked pairs as ``focus, src, dst``, smaller id first."""
    candidate_pairs = canonical_pairs(incident_pairs(pairs, focuses), ["focus"])
    existing_links = canonical_pairs(incident_pairs(edges, focuses), ["focus"])
    return candidate_pairs.join(
        existing_links, ["focus", *ENDPOINT_COLUMNS], "left_anti"
    )


def _merge_hint_if_scoped(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    return df.hint("merge") if scope else df
