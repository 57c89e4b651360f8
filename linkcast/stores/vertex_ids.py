"""A stored, append-only vertex index that never renumbers existing vertices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkcast.operators.graph import distinct_ids
from linkcast.operators.indexing import vertex_index
from linkcast.stores.batch_table import BatchTable


class VertexIndexTable:
    """A table of ``id, vid, is_new``, where ``is_new`` marks ids added after the initial load."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(spark, folder, "id string, vid bigint, is_new boolean")

    def start_from(self, vertices: DataFrame) -> None:
        """Index the initial vertices starting from 0, unless the table is already initialised."""
        if self._table.next_number() == 0:
            self._table.append(vertex_index(vertices).withColumn("is_new", lit(False)))

    def extend(self, vertices: DataFrame) -> None:
        """Assign the next ``vid`` values, in ascending order, to the ids not yet indexed."""
        stored = self.read()
        new_ids = distinct_ids(vertices).join(stored, "id", "left_anti")
        indexed = vertex_index(new_ids, start=stored.count())
        if not indexed.isEmpty():
            self._table.append(indexed.withColumn("is_new", lit(True)))

    def read(self) -> DataFrame:
        """Return the full index."""
        return self._table.read()
