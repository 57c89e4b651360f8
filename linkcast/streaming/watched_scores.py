"""Common-neighbour scores for watched vertices, updated incrementally as links change."""

from pyspark.sql import DataFrame

from linkcast.functions.events import is_valid_change
from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.focus import aggregate_two_hop_pairs
from linkcast.operators.frames import union_by_name, total
from linkcast.operators.graph import distinct_ids
from linkcast.operators.neighborhoods import NearNeighborhoods
from linkcast.operators.skew import HotKeys, make_approx_id_filter
from linkcast.sources.scratch import materialize
from linkcast.stores.batch_table import BatchTable
from linkcast.stores.links import LinkTable
from linkcast.streaming.job import StreamJob


class WatchedScores(StreamJob):
    """Maintains ``focus, candidate, cn`` for unlinked vertices that share a neighbour with a focus.

    The initial graph ``edges`` and ``focuses`` are stored on the first run in a folder. Scores are
    never recomputed. Each micro-batch adds and subtracts the two-hop walks over the links it added
    and removed, so a candidate is dropped once it links to the focus or has no common neighbours.
    """

    _SCHEMA = "focus string, candidate string, cn bigint, linked bigint"

    def __init__(self, edges: DataFrame, focuses: DataFrame, folder: str):
        super().__init__(edges.sparkSession, folder)
        self._links = LinkTable(self.spark, f"{folder}/links")
        self._focuses = BatchTable(self.spark, f"{folder}/focuses", "id string")
        self._scores = BatchTable(
            self.spark,
            f"{folder}/scores",
            self._SCHEMA,
            merge=_compute_net_changes,
            sort_by=["candidate"],
        )
        if 0 not in self._scores:
            self._links.start_from(edges)
            self._focuses.append(distinct_ids(focuses), 0)
            graph = NearNeighborhoods(self._links.first_links())
            self._scores.append(aggregate_two_hop_pairs(graph, self._focuses.read()), 0)
        elif not self._links.is_started():
            raise FileExistsError(
                f"{folder} holds scores without their links; choose a new folder"
            )

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(is_valid_change()).select(
            "event_id", *ENDPOINT_COLUMNS, "kind", "event_time"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        table_batch_id = batch_id + 1
        self._links.merge(batch_df, table_batch_id)
        link_deltas = self._links.flips(table_batch_id)
        hot_keys = HotKeys.of(link_deltas, "id")

        # A walk changes if its first hop changes, or if its second hop changes after an existing first hop.
        first_hop_deltas = hot_keys.lookup(
            link_deltas, self._focuses.read(), "id"
        ).toDF("focus", "id", "sign")
        first_hop_deltas = materialize(first_hop_deltas)
        second_hop_deltas = hot_keys.lookup(
            link_deltas, self._old_first_steps(link_deltas, table_batch_id), "id"
        )
        walks = union_by_name(
            self._continue_walks(first_hop_deltas, table_batch_id), second_hop_deltas
        )
        changes = union_by_name(
            walks.selectExpr("focus", "nbr AS candidate", "sign AS cn"),
            first_hop_deltas.selectExpr("focus", "id AS candidate", "sign AS linked"),
        )
        self._scores.append(_compute_net_changes(changes), table_batch_id)

    def result(self) -> DataFrame:
        candidates = self._scores.read().filter("linked = 0 AND candidate != focus")
        return candidates.select("focus", "candidate", "cn")

    def _old_first_steps(self, endpoints: DataFrame, table_batch_id: int) -> DataFrame:
        """Return ``focus, id`` for focus links before the batch, at least those to ``endpoints``."""
        endpoint_filter = make_approx_id_filter(endpoints, "candidate")
        links = self._scores.read(
            table_batch_id, lambda df: endpoint_filter(df.filter("linked != 0"))
        )
        return links.filter("linked = 1").selectExpr("focus", "candidate AS id")

    def _continue_walks(self, first_hops: DataFrame, table_batch_id: int) -> DataFrame:
        """Return ``focus, nbr, sign`` rows that sum to a hop's sign for each neighbour of its ``id``."""
        adjacency = self._links.signed_adjacency(table_batch_id + 1).withColumnRenamed(
            "sign", "onward"
        )
        adjacency = make_approx_id_filter(first_hops, "id")(adjacency)
        walks = HotKeys.of(adjacency, "id").lookup(adjacency, first_hops, "id")
        return walks.selectExpr("focus", "nbr", "sign * onward AS sign")


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy("focus", "candidate").agg(total("cn"), total("linked"))
    return totals.filter("cn != 0 OR linked != 0")
