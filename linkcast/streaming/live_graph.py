"""A stored graph kept up to date from the feed using merge-on-read.

Each micro-batch only appends its events to a backlog, which readers merge into the buckets of the
latest version at scan time. Once the backlog exceeds a fraction of the graph's size, it is compacted
into a new version. Neither step shuffles the graph, and the stream is stateless.
"""

from functools import lru_cache

from pyspark.sql import DataFrame

from linkcast.functions.events import is_valid_change
from linkcast.sources.folders import list_folder
from linkcast.sources.tables import STREAM_SCHEMAS
from linkcast.stores.batch_table import BatchTable
from linkcast.stores.stored_graph import StoredGraph
from linkcast.streaming.job import StreamJob


class LiveGraph(StreamJob):
    """Applies the feed's changes to the initial graph ``start``; see :meth:`StoredGraph.follow`.

    Version n is stored in ``<folder>/versions/<n>`` and covers the first n micro-batches. A new one
    is written once the backlog exceeds ``backlog_share`` events per link or reaches ``most_batches``
    micro-batches. Both thresholds affect cost but never results. Older versions and their backlogs
    are retained for existing readers; the job itself no longer needs them.
    """

    def __init__(
        self,
        start: StoredGraph,
        folder: str,
        backlog_share: float = 0.25,
        most_batches: int = 1000,
    ):
        super().__init__(start.spark, folder)
        self._start = start
        self._backlog_share = backlog_share
        self._most_batches = most_batches
        self._stored = lru_cache(1)(self._open)
        self._current = lru_cache(1)(self._with_backlog)

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(is_valid_change())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._latest_version()
        batch_count = batch_id + 1
        if version >= batch_count:
            return
        graph = self._stored(version)
        backlog = self._backlog(version)
        backlog.append(batch_df, batch_id)
        pending_df = backlog.read()
        batch_limit_reached = batch_count - version >= self._most_batches
        if (
            batch_limit_reached
            or pending_df.count() > self._backlog_share * graph.link_count
        ):
            graph.follow(
                pending_df,
                self._folder_of(batch_count),
                f"batches-{version}-to-{batch_id}",
            )

    def graph(self) -> StoredGraph:
        """Return a snapshot of the graph after all stored micro-batches, unaffected by later ones."""
        version = self._latest_version()
        return self._current(version, self._backlog(version).next_number())

    def result(self) -> DataFrame:
        """Return the links of :meth:`graph`."""
        return self.graph().links

    def _latest_version(self) -> int:
        names = list_folder(self.spark, f"{self.folder}/versions")
        versions = sorted(
            (int(name) for name in names if name.isdecimal()), reverse=True
        )
        committed = (
            n
            for n in versions
            if StoredGraph.is_finished(self.spark, self._folder_of(n))
        )
        return next(committed, 0)

    def _folder_of(self, version: int) -> str:
        return f"{self.folder}/versions/{version}"

    def _backlog(self, version: int) -> BatchTable:
        folder = f"{self.folder}/backlogs/{version}"
        return BatchTable(self.spark, folder, STREAM_SCHEMAS["link_events"])

    def _open(self, version: int) -> StoredGraph:
        return (
            StoredGraph(self.spark, self._folder_of(version))
            if version
            else self._start
        )

    def _with_backlog(self, version: int, batch_count: int) -> StoredGraph:
        graph = self._stored(version)
        return (
            graph.after(self._backlog(version).read(before=batch_count))
            if batch_count
            else graph
        )
