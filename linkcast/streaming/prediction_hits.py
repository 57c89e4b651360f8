"""Streaming evaluation of common-neighbour predictions against observed link additions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, to_date

from linkcast.functions.events import is_valid_addition
from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    has_distinct_endpoints,
    canonical_pair,
)
from linkcast.operators.frames import total
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.scoring import SharedNeighbors
from linkcast.operators.skew import HotKeys
from linkcast.stores.batch_table import BatchTable
from linkcast.streaming.deliveries import ExactlyOnceEventJob

# A micro-batch within both thresholds is scored without shuffling the graph.
_SMALL_ROW_THRESHOLD = 1_000_000
_SMALL_FRACTION_THRESHOLD = 0.01


class PredictionHits(ExactlyOnceEventJob):
    """Counts each day's link additions by whether ``graph`` predicted them.

    An addition is ``known`` if the link is already in the graph, ``foreseen`` if it is new and its
    endpoints have a common neighbour, and ``unforeseen`` otherwise.
    """

    _SCHEMA = (
        "event_day date, additions bigint, known bigint, foreseen bigint, cn_sum bigint"
    )

    def __init__(self, graph: Neighborhoods, folder: str):
        super().__init__(graph.spark, folder)
        self._graph = graph.prepare()
        self._table = BatchTable(
            self.spark, f"{folder}/daily", self._SCHEMA, merge=_aggregate_by_day
        )

    def select(self, events: DataFrame) -> DataFrame:
        return events.filter(is_valid_addition() & has_distinct_endpoints()).select(
            "event_id",
            "logged_at",
            to_date("event_time").alias("event_day"),
            *canonical_pair(),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        pairs = batch_df.groupBy("event_day", *ENDPOINT_COLUMNS).agg(
            count("*").alias("additions")
        )
        is_small = batch_df.count() <= min(
            _SMALL_ROW_THRESHOLD, self._graph.link_count * _SMALL_FRACTION_THRESHOLD
        )
        shared_neighbors = SharedNeighbors(
            self._graph, pairs, HotKeys.of(batch_df, *ENDPOINT_COLUMNS), few=is_small
        )
        existing_links = self._graph.links.join(
            pairs, list(ENDPOINT_COLUMNS), "left_semi"
        )
        scored_df = shared_neighbors.aggregate({"cn": count("*")}).join(
            existing_links, list(ENDPOINT_COLUMNS), "left"
        )
        counts = scored_df.withColumn("linked", col("forward").isNotNull()).selectExpr(
            "event_day",
            "additions",
            "IF(linked, additions, 0) AS known",
            "IF(NOT linked AND cn > 0, additions, 0) AS foreseen",
            "IF(linked, 0, additions * cn) AS cn_sum",
        )
        self._table.append(_aggregate_by_day(counts), batch_id)

    def result(self) -> DataFrame:
        return self._table.read().selectExpr(
            "event_day",
            "additions",
            "known",
            "foreseen",
            "additions - known - foreseen AS unforeseen",
            "try_divide(cn_sum, foreseen) AS mean_cn",
        )


def _aggregate_by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_day").agg(*map(total, counts.columns[1:]))
