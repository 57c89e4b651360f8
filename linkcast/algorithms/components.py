"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each vertex picks the highest-degree vertex among itself and its neighbours as its parent, choosing
randomly between vertices of similar degree. Vertices with the same leader (grandparent) are then
merged. The graph shrinks geometrically, so a few rounds are enough regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by

from linkcast.functions.pairs import ENDPOINT_COLUMNS, has_distinct_endpoints
from linkcast.operators.frames import union_by_name
from linkcast.operators.graph import distinct_ids, with_group_columns
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.sources.scratch import materialize, release


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return ``id, component, component_size``, labelling each component with its smallest id.

    Isolated vertices in ``vertices`` become singleton components.
    """
    graph, contractions = Neighborhoods(edges), []
    while not contractions or not graph.links.isEmpty():
        leaders = _choose_leaders(graph, seed=len(contractions))
        contractions.append((leaders, graph.hot))
        graph = _contract_graph(graph, leaders)
    release(graph.links)

    roots = contractions.pop()[0].toDF("id", "root")
    for leaders, hot_keys in reversed(contractions):
        joined = hot_keys.lookup(
            leaders, roots.toDF("leader", "root"), "leader", how="left"
        )
        roots = joined.selectExpr("id", "coalesce(root, leader) AS root")
    if vertices is not None:
        grouped_by_id = union_by_name(roots, distinct_ids(vertices)).groupBy("id")
        roots = grouped_by_id.agg(expr("coalesce(max(root), id) AS root"))
    return with_group_columns(roots, "root").selectExpr(
        "id", "group_id AS component", "group_size AS component_size"
    )


def _choose_leaders(graph: Neighborhoods, seed: int) -> DataFrame:
    """Return ``id, leader``, where the leader is the parent of the vertex's parent."""
    priority = (
        f"shiftleft(floor(log2(neighbor_count)), 56) + (xxhash64({seed}, id) >>> 8)"
    )
    priorities = graph.vertices.selectExpr("id AS nbr", f"{priority} AS standing")
    candidates = union_by_name(
        graph.hot.lookup(graph.adjacency, priorities, "nbr"),
        priorities.withColumn("id", col("nbr")),
    )
    parents = materialize(
        candidates.groupBy("id").agg(max_by("nbr", "standing").alias("nbr"))
    )
    grandparents = graph.hot.lookup(parents, parents.toDF("nbr", "leader"), "nbr")
    leaders = materialize(grandparents.select("id", "leader"))
    release(parents)
    return leaders


def _contract_graph(graph: Neighborhoods, leaders: DataFrame) -> Neighborhoods:
    """Merge each vertex into its leader and release the materialized tables of ``graph``."""
    links = graph.links
    for endpoint in ENDPOINT_COLUMNS:
        joined = graph.hot.lookup(links, leaders.toDF(endpoint, "leader"), endpoint)
        links = joined.withColumn(endpoint, col("leader")).drop("leader")
    contracted = Neighborhoods(links.filter(has_distinct_endpoints()))
    _ = contracted.links
    release(graph.links, graph.vertices)
    return contracted
