"""Parquet tables that are bucketed and sorted by a key, so joins on it do not shuffle them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from linkcast.settings import sorted_table_codec
from linkcast.sources.folders import staging_path_for, resolve_hadoop_path, rename

_COLUMNS = "_layout/columns"


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed Parquet table at ``path``, with one sorted file per bucket.

    Spark only reads bucketing metadata from its catalog. The table is registered there temporarily
    while it is written or opened, so any session can use it, with or without a metastore.
    """

    path: str
    key: Sequence[str]
    buckets: int

    def publish(self, rows: DataFrame) -> None:
        """Write the table atomically. It must not already exist."""
        spark = rows.sparkSession
        staging_path = staging_path_for(spark, self.path)
        writer = rows.repartition(self.buckets, *self.key).write.format("parquet")
        # Sorted ids compress much better with this codec than with Spark's default.
        writer = writer.option("compression", sorted_table_codec(spark))
        with _temp_table_name(spark) as name:
            writer.bucketBy(self.buckets, *self.key).sortBy(*self.key).saveAsTable(
                name, path=staging_path
            )
        # Store the schema separately: an empty table has no bucket files to infer it from.
        rows.limit(0).write.parquet(f"{staging_path}/{_COLUMNS}")
        rename(spark, staging_path, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its bucketing and sort order available to the optimiser."""
        fs, hadoop_path = resolve_hadoop_path(spark, self.path)
        escaped_uri = (
            fs.makeQualified(hadoop_path)
            .toString()
            .replace("\\", r"\\")
            .replace("'", r"\'")
        )
        schema_ddl = spark.read.parquet(f"{self.path}/{_COLUMNS}").schema.toDDL()
        key = ", ".join(self.key)
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet LOCATION '{escaped_uri}'"
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            )
            return spark.table(name)

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the table as plain Parquet, avoiding a task per bucket when bucketing is unneeded."""
        schema = spark.read.parquet(f"{self.path}/{_COLUMNS}").schema
        return spark.read.schema(schema).parquet(self.path)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table. Its files are not deleted."""
    name = f"linkcast_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
