"""An append-only Parquet table written in numbered batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkcast.sources.folders import list_folder, publish

BATCHES_PER_SNAPSHOT = 16


class BatchTable:
    """A table of ``<folder>/batch=<batch_id>`` partitions, each written once and atomically.

    Appends are idempotent per batch id, so a job can safely replay its last batch.
    With ``merge``, a function that reduces rows to one per key, the table is merge-on-read: each
    batch holds only changes, and periodic snapshots limit how many batches a read must scan.
    Snapshots and the first batch, which hold most of the rows, are sorted by ``sort_by`` so that
    lookups of a few keys can skip most of their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = folder
        self._snapshots = f"{folder}/_snapshots"
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._partition_by = partition_by
        self._sort_by = sort_by

    def __contains__(self, batch_id: int) -> bool:
        return batch_id in self._numbers(self._folder)

    def next_number(self) -> int:
        """Return the next batch id, or 0 for a new table."""
        return max(self._numbers(self._folder), default=-1) + 1

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write ``rows`` as batch ``batch_id`` (by default the next), unless it already exists."""
        next_batch_id = self.next_number()
        if batch_id is None:
            batch_id = next_batch_id
        elif batch_id in self:
            return
        elif batch_id < next_batch_id:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {next_batch_id - 1}"
            )
        rows = rows.to(self._schema)
        rows = self._in_order(rows) if next_batch_id == 0 else rows
        publish(rows, f"{self._folder}/batch={batch_id}", self._partition_by)
        if self._merge and len(self._parts()[1]) >= BATCHES_PER_SNAPSHOT:
            snapshot = self._in_order(self.read())
            publish(snapshot, f"{self._snapshots}/batch={batch_id}", self._partition_by)

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state just prior to the batch id ``before``.

        ``narrow`` filters by key before the merge, so only the selected keys are merged. It must
        keep all stored rows for those keys.
        """
        rows = self.unmerged(before)
        if narrow:
            rows = narrow(rows)
        return self._merge(rows) if self._merge else rows

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Return the stored rows that :meth:`read` merges, possibly several per key."""
        snapshot_ids, delta_ids = self._parts(before)
        rows = self._scan(self._folder, delta_ids)
        return (
            rows.unionByName(self._scan(self._snapshots, snapshot_ids))
            if snapshot_ids
            else rows
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows of a single batch, as written."""
        return self._scan(self._folder, [batch_id])

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self._sort_by) if self._sort_by else rows

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the ids of the latest applicable snapshot, if any, and of the batches after it."""
        snapshot_ids = self._numbers(self._snapshots, before)[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            n for n in self._numbers(self._folder, before) if n > last_compacted_id
        ]

    def _numbers(self, folder: str, before: int | None = None) -> list[int]:
        names = [
            name
            for name in list_folder(self.spark, folder)
            if name.startswith("batch=")
        ]
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in names)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _scan(self, folder: str, batch_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        if batch_ids:
            reader = reader.option("basePath", folder)
        return reader.parquet(*(f"{folder}/batch={n}" for n in batch_ids)).select(
            *self._schema.names
        )
