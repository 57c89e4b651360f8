"""Read text files with a header line, using one scan for data and a bounded read for headers.

Spark does not expose line numbers within a file, but it does number the rows within a task. Files
are therefore read with one split per task, so a file's header is the first row of the task that
reads its first split. Lines that are empty or all spaces are ignored.
"""

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
    unix_micros,
    when,
)

# Up to this size, reading a whole file is cheaper than stopping the scan early.
SMALL_FILE_BYTES = 1 << 20

_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")
_ROW_INDEX_MASK = (1 << 33) - 1


class TextFiles:
    """Reader for a text file, or for all files under a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._scan = _single_split_session(spark).read.text(
            path, recursiveFileLookup=True
        )

    def bodies(self) -> DataFrame:
        """Return ``line, file_path, file_size`` for all non-header lines."""
        return (
            self._lines(lit(True))
            .filter("NOT is_header")
            .select("line", *_FILE_METADATA_COLUMNS[:2])
        )

    def headers(self) -> DataFrame:
        """Return ``header, file_path, file_size, file_modification_time`` using bounded reads."""
        is_small = col("_metadata.file_size") <= SMALL_FILE_BYTES
        header = when(
            col("is_header"),
            struct(col("line").alias("header"), *_FILE_METADATA_COLUMNS),
        )
        small_df = (
            self._lines(is_small).select(header.alias("own")).dropna().select("own.*")
        )
        large_rows = _collect_first_per_task(self._lines(~is_small), header)
        return (
            small_df.union(self._spark.createDataFrame(large_rows, small_df.schema))
            if large_rows
            else small_df
        )

    def _lines(self, file_filter: Column) -> DataFrame:
        is_first = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
        lines = self._scan.filter(file_filter & (trim("value") != "")).select(
            col("value").alias("line"),
            (is_first & (col("_metadata.file_block_start") == 0)).alias("is_header"),
            *(f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS[:2]),
            unix_micros("_metadata.file_modification_time").alias(
                "file_modification_time"
            ),
        )
        # A union uses its left side's session, so start from an empty DataFrame in the caller's.
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in lines.dtypes
        )
        return self._spark.sql(f"SELECT {null_columns} WHERE false").union(lines)


def _collect_first_per_task(df: DataFrame, value: Column) -> list[Row]:
    """Collect ``value`` from the first row of each task, skipping nulls.

    ``limit(1)`` stops each task after one row but returns only one row overall, so the values are
    captured by an ``Observation`` upstream of the limit. Collecting is safe because there is at
    most one value per file, and the driver already holds the file listing.
    """
    if df.isEmpty():
        return []
    observation = Observation()
    observed_df = df.observe(observation, collect_set(value).alias("values"))
    observed_df.limit(1).write.format("noop").mode("append").save()
    return observation.get["values"]


def _single_split_session(spark: SparkSession) -> SparkSession:
    """Clone the session, raising the file open cost so that each task reads only one split."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session
