"""Batch and streaming readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

STREAM_SCHEMAS = {
    "graph_edges": "src string, dst string, count string",
    "link_events": (
        "event_id bigint, src string, dst string, relationship string, kind string,"
        " event_time timestamp_ntz, logged_at timestamp_ntz"
    ),
    "link_requests": (
        "request_id bigint, id string, measure string, top_k int, requested_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a hash that changes when a file in these tables is added, removed or rewritten."""
    return files_fingerprint(spark, *(f"{data_dir}/{name}.parquet" for name in names))


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash of the path, size and modification time of every file under ``paths``."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    hash_expr = "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    return files.selectExpr(hash_expr).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream with an explicit schema. New files arrive as new rows."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    # A file stream accepts a single file only as a glob, hence the braces.
    path = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
