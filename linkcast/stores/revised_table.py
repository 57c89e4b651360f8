"""A Parquet table whose rows can be replaced, batch by batch, without rewriting the others."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from linkcast.operators.frames import union_by_name, total
from linkcast.stores.batch_table import BatchTable


class ChangelogTable:
    """Distinct rows, stored as batches of inserts (``sign`` 1) and retractions (``sign`` -1)."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, sort_by: Sequence[str]
    ):
        self._columns = StructType.fromDDL(schema).names
        self._table = BatchTable(
            spark, folder, f"{schema}, sign bigint", _net_changes, sort_by=sort_by
        )

    def revise(
        self, old_rows: DataFrame, new_rows: DataFrame, batch_number: int
    ) -> None:
        """Replace ``old_rows`` with ``new_rows`` unless the batch exists. Rows in both are skipped."""
        signed = (
            df.select(*self._columns, lit(sign).alias("sign"))
            for df, sign in ((old_rows, -1), (new_rows, 1))
        )
        self._table.append(_net_changes(union_by_name(*signed)), batch_number)

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """See :meth:`BatchTable.read`."""
        return self._table.read(before, narrow).select(*self._columns)


def _net_changes(signed: DataFrame) -> DataFrame:
    return (
        signed.groupBy(*signed.drop("sign").columns)
        .agg(total("sign"))
        .filter("sign != 0")
    )
