"""Maximum spanning forest using Boruvka's algorithm.

The heaviest link leaving any set of vertices belongs to the forest. In each round, every vertex
selects its heaviest link, and vertices connected by the selected links are merged. With random
weights the graph shrinks geometrically, regardless of its diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, struct

from linkcast.functions.pairs import ENDPOINT_COLUMNS, has_distinct_endpoints
from linkcast.operators.frames import column_named, union_by_name
from linkcast.operators.skew import HotKeys
from linkcast.sources.scratch import materialize, release

_POINTER_JUMP_STEPS = 4
# A link's endpoints in the contracted graph.
_MERGED_ENDPOINT_COLUMNS = ("_one", "_other")


def spanning_forest(links: DataFrame, weight: Column) -> DataFrame:
    """Return the ``src, dst`` pairs of a maximum spanning forest of the distinct ``links``.

    ``weight`` must be a deterministic function of a link's columns, such as a hash. Ties go to the
    greater pair of ids, so the result does not depend on partitioning. ``links`` is scanned more
    than once.
    """
    link = struct(
        *ENDPOINT_COLUMNS, *map(column_named, links.drop(*ENDPOINT_COLUMNS).columns)
    ).alias("link")
    remaining, endpoints = links.filter(has_distinct_endpoints()), ENDPOINT_COLUMNS
    forest_links = [remaining.limit(0).select(link)]
    while not remaining.isEmpty():
        both_directions = ", ".join(
            f"struct({src} AS id, {dst} AS nbr)"
            for src, dst in (endpoints, endpoints[::-1])
        )
        best_links = materialize(
            remaining.select(
                expr(f"inline(array({both_directions}))"), weight.alias("weight"), link
            )
            .groupBy("id")
            .agg(
                expr("max(struct(weight, link, nbr)) AS pick"),
                count("*").alias("links"),
            )
            .select("id", "pick.link", "pick.nbr", "links")
        )
        forest_links.append(best_links.select("link"))
        contracted = _contract_edges(
            remaining, endpoints, best_links, struct(weight.alias("weight"), link)
        )
        release(remaining)
        remaining, endpoints = contracted, _MERGED_ENDPOINT_COLUMNS
    return (
        union_by_name(*forest_links)
        .select(*(f"link.{endpoint}" for endpoint in ENDPOINT_COLUMNS))
        .distinct()
    )


def _contract_edges(
    links: DataFrame,
    endpoints: tuple[str, str],
    best_links: DataFrame,
    weighted_link: Column,
) -> DataFrame:
    """Merge vertices along ``best_links`` and keep only the heaviest of any parallel links.

    Every chain of selected links ends in two vertices that select each other. Vertices whose walks
    end on the same pair are merged, with the smaller id of the pair as their leader.
    """
    hot_keys = HotKeys.from_counts(best_links, "id", "links")
    parents = best_links.selectExpr("id AS at", "nbr")
    walks = best_links.selectExpr("id", "nbr AS at")
    for _ in range(_POINTER_JUMP_STEPS - 1):
        walks = hot_keys.lookup(walks, parents, "at").selectExpr(
            "id", "at AS before", "nbr AS at"
        )
    leaders = materialize(walks.select("id", least("before", "at").alias("leader")))
    for endpoint, merged_endpoint in zip(endpoints, _MERGED_ENDPOINT_COLUMNS):
        joined = hot_keys.lookup(links, leaders.toDF(endpoint, "_leader"), endpoint)
        links = joined.withColumn(merged_endpoint, col("_leader")).drop("_leader")
    pair_key = (
        func(*_MERGED_ENDPOINT_COLUMNS).alias(name)
        for func, name in zip((least, greatest), _MERGED_ENDPOINT_COLUMNS)
    )
    grouped_by_pair = links.filter(" != ".join(_MERGED_ENDPOINT_COLUMNS)).groupBy(
        *pair_key
    )
    heaviest = grouped_by_pair.agg(F.max(weighted_link)["link"].alias("link"))
    contracted = materialize(heaviest.select(*_MERGED_ENDPOINT_COLUMNS, "link.*"))
    release(leaders)
    return contracted
