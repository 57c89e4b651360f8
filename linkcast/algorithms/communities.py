"""Community detection by label propagation (Raghavan, Albert and Kumara, 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from linkcast.algorithms.routes import Routes, repeat
from linkcast.operators.frames import union_by_name
from linkcast.operators.neighborhoods import Neighborhoods


def label_propagation(graph: Neighborhoods, iterations: int = 5) -> DataFrame:
    """Return ``id, community`` for every vertex.

    Each vertex starts with its id as its label. In each iteration, all vertices synchronously adopt
    the most frequent label among their neighbours and themselves. Ties go to the smallest label, so
    the result is deterministic.
    """
    edges_with_self_loops = union_by_name(
        graph.adjacency.filter("id != nbr").select("id", "nbr"),
        graph.vertices.selectExpr("id", "id AS nbr"),
    )
    # Map-side aggregation barely reduces the messages, so shuffle them only once. Salt hot vertices
    # by label to avoid skew.
    split = graph.hot.split("id", by="community")
    partition_keys, salt = (
        (["id", "booth"], split.salt()) if split else (["id"], lit(0))
    )
    top_label = expr("min(struct(-count AS deficit, community)) AS leader")
    with Routes(edges_with_self_loops, graph.hot, graph.partitions) as routes:

        def update_labels(labels: DataFrame) -> DataFrame:
            return (
                routes.send(labels)
                .selectExpr("nbr AS id", "community")
                .withColumn("booth", salt)
                .repartition(graph.partitions, *partition_keys)
                .groupBy(*partition_keys, "community")
                .count()
                .groupBy(*partition_keys)
                .agg(top_label)
                .groupBy("id")
                .agg(expr("min(leader).community AS community"))
            )

        return repeat(
            update_labels,
            graph.vertices.selectExpr("id", "id AS community"),
            iterations,
        )
