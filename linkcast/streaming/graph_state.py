"""Streaming jobs that maintain per-edge and per-vertex graph state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkcast.functions.events import is_valid_change
from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    has_both_endpoints,
    canonical_pair,
)
from linkcast.operators.frames import total
from linkcast.operators.neighborhoods import to_adjacency
from linkcast.stores.batch_table import BatchTable
from linkcast.streaming.deliveries import (
    ExactlyOnceEventJob,
    is_first_seen,
    with_delivery_counts,
)
from linkcast.streaming.job import StreamJob

_DEGREE_COLUMNS = ("out_degree", "in_degree", "neighbor_count")


class LinkState(ExactlyOnceEventJob):
    """Tracks each edge's ``active`` flag, last change time, and addition and removal counts."""

    _SCHEMA = (
        "src string, dst string, additions bigint, removals bigint,"
        " latest struct<event_time: timestamp_ntz, event_id: bigint, kind: string>"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = BatchTable(
            spark, f"{folder}/links", self._SCHEMA, merge=_aggregate_by_edge
        )

    def select(self, events: DataFrame) -> DataFrame:
        return events.filter(is_valid_change()).drop("relationship")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.selectExpr(
            *ENDPOINT_COLUMNS,
            "int(kind = 'add') AS additions",
            "int(kind = 'remove') AS removals",
            "struct(event_time, event_id, kind) AS latest",
        )
        self._table.append(_aggregate_by_edge(changes), batch_id)

    def result(self) -> DataFrame:
        latest_exprs = (
            "latest.kind = 'add' AS active",
            "latest.event_time AS changed_at",
        )
        return self._table.read().selectExpr("* EXCEPT (latest)", *latest_exprs)


class DegreeCounts(StreamJob):
    """Tracks each vertex's ``out_degree``, ``in_degree`` and ``neighbor_count`` in an edge stream.

    The state has one small entry per link, so a hub's neighbours never accumulate under one key.
    Edges have no timestamp, so state cannot be evicted.
    """

    output_mode = "update"
    _SCHEMA = "id string, out_degree bigint, in_degree bigint, neighbor_count bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = BatchTable(
            spark, f"{folder}/degrees", self._SCHEMA, merge=_aggregate_by_vertex
        )

    def transform(self, edges: DataFrame) -> DataFrame:
        direction_flags = expr("int(src <= dst) AS forward"), expr(
            "int(src >= dst) AS backward"
        )
        links = edges.filter(has_both_endpoints()).select(
            *direction_flags, *canonical_pair()
        )
        return with_delivery_counts(links, *ENDPOINT_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        links = batch_df.groupBy(*ENDPOINT_COLUMNS).agg(
            total("forward"), total("backward"), is_first_seen()
        )
        degree_deltas = to_adjacency(links).selectExpr(
            "id", "outgoing", "incoming", "int(is_first)"
        )
        self._table.append(
            _aggregate_by_vertex(degree_deltas.toDF("id", *_DEGREE_COLUMNS)), batch_id
        )

    def result(self) -> DataFrame:
        return self._table.read()


def _aggregate_by_edge(changes: DataFrame) -> DataFrame:
    latest = F.max("latest").alias("latest")
    return changes.groupBy(*ENDPOINT_COLUMNS).agg(
        total("additions"), total("removals"), latest
    )


def _aggregate_by_vertex(gains: DataFrame) -> DataFrame:
    return gains.groupBy("id").agg(*map(total, _DEGREE_COLUMNS))
