"""Property graphs: a vertex table and an edge table, each with arbitrary attributes."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    has_both_endpoints,
)
from linkcast.operators.frames import column_named, require_columns
from linkcast.operators.skew import HotKeys
from linkcast.sources.folders import publish_missing
from linkcast.sources.scratch import materialize


@dataclass(frozen=True)
class PropertyGraph:
    """A graph with one vertex row per ``id`` and directed edges with non-null endpoints."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PropertyGraph:
        """Load the graph stored at ``path``."""
        return cls(
            spark.read.parquet(f"{path}/vertices"), spark.read.parquet(f"{path}/edges")
        )

    def save(self, path: str, source_id: str | None = None) -> PropertyGraph:
        """Write both tables to a new directory for later jobs, and return the stored graph.

        ``source_id`` identifies the input. Saving again with the same id resumes an interrupted
        write.
        """
        publish_missing(
            path, source_id or uuid4().hex, vertices=self.vertices, edges=self.edges
        )
        return self.load(self.edges.sparkSession, path)

    def persist(self) -> PropertyGraph:
        """Cache both tables for later jobs in this session."""
        return PropertyGraph(self.vertices.persist(), self.edges.persist())

    def unpersist(self) -> PropertyGraph:
        """Remove both tables from the cache."""
        return PropertyGraph(self.vertices.unpersist(), self.edges.unpersist())

    def triplets(self) -> DataFrame:
        """Inner-join each edge to its endpoints' attributes, as ``src_*`` and ``dst_*``."""
        hot_keys = HotKeys.of(self.edges, *ENDPOINT_COLUMNS)
        attributes = [name for name in self.vertices.columns if name != "id"]
        joined, columns = self.edges, self.edges.columns
        for endpoint in ENDPOINT_COLUMNS:
            renames = {name: f"{endpoint}_{name}" for name in attributes}
            joined = hot_keys.lookup(
                joined,
                self.vertices.withColumnsRenamed({**renames, "id": endpoint}),
                endpoint,
            )
            columns = [*columns, *renames.values()]
        return joined.select(*map(column_named, columns))


def build_graph(edges: DataFrame, vertices: DataFrame | None = None) -> PropertyGraph:
    """Build a graph from ``edges`` and ``vertices``, which defaults to the edge endpoints.

    Rows with a null id or endpoint are dropped. Vertices are deduplicated by id, keeping the row
    with the greatest attribute values so that the result is deterministic.
    """
    require_columns(edges, "edges", *ENDPOINT_COLUMNS)
    edges = edges.filter(has_both_endpoints())
    if vertices is None:
        return PropertyGraph(endpoint_vertices(edges), edges)
    require_columns(vertices, "vertices", "id")
    grouped = vertices.filter("id IS NOT NULL").groupBy("id")
    return PropertyGraph(
        grouped.agg(F.max(struct("*")).alias("row")).select("row.*"), edges
    )


def endpoint_vertices(edges: DataFrame, distinct: bool = True) -> DataFrame:
    """Return the ``id`` of every non-null endpoint, deduplicated unless ``distinct`` is false."""
    require_columns(edges, "edges", *ENDPOINT_COLUMNS)
    endpoints = edges.select(explode_endpoints()).filter("id IS NOT NULL")
    return endpoints.distinct() if distinct else endpoints


def distinct_ids(vertices: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct non-null ``id`` values, per group if ``group_columns`` are given."""
    require_columns(vertices, "vertices", *group_columns, "id")
    return vertices.filter("id IS NOT NULL").select(*group_columns, "id").distinct()


def with_group_columns(members: DataFrame, key: str) -> DataFrame:
    """Add ``group_id``, the smallest ``id`` with the same ``key``, and ``group_size``."""
    members = materialize(members)
    groups = members.groupBy(key).agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return HotKeys.of(members, key).lookup(members, groups, key)
