"""An append-only Parquet table, partitioned by day and batch and read a few days at a time."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod

from linkcast.sources.folders import list_folder, exists, publish, rename

DAY_FOLDERS = 1024


class DailyTable:
    """A table partitioned as ``<folder>/day=<day>/batch=<number>``.

    The day is the top-level partition, so reads open only the requested days. Days are stored
    modulo :data:`DAY_FOLDERS`, so outlier timestamps cannot create unlimited partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def append(self, df: DataFrame, batch_number: int) -> list[int]:
        """Append the rows with a non-null ``day`` and return their :func:`distinct_partition_days`.

        Each day of a batch is written atomically. A replayed batch writes only its missing days.
        """
        days = distinct_partition_days(df)
        df = df.withColumn("day", pmod("day", DAY_FOLDERS))
        partition_paths = {
            day: f"{self._folder}/day={day}/batch={batch_number}" for day in days
        }
        if missing_days := [
            day
            for day, path in partition_paths.items()
            if not exists(self._spark, path)
        ]:
            staging_path = f"{self._folder}/_arrivals/{uuid4().hex}"
            publish(df.filter(col("day").isin(missing_days)), staging_path, ["day"])
            for day in missing_days:
                rename(self._spark, f"{staging_path}/day={day}", partition_paths[day])
        return days

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read the partitions for ``days``, including any other days that share those partitions."""
        requested_partitions = {f"day={day % DAY_FOLDERS}" for day in days}
        existing_partitions = requested_partitions.intersection(
            list_folder(self._spark, self._folder)
        )
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *(f"{self._folder}/{name}" for name in existing_partitions)
        )


def distinct_partition_days(df: DataFrame) -> list[int]:
    """Collect the distinct ``day`` values modulo :data:`DAY_FOLDERS`, which bounds their number."""
    partition_days = (
        df.select(pmod("day", DAY_FOLDERS).alias("day")).dropna().distinct()
    )
    return [row.day for row in partition_days.collect()]
