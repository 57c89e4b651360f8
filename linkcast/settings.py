"""Spark session settings used by the library. Explicitly set values are never overridden."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

BROADCAST_ROWS = "spark.linkcast.broadcastRows"
CHECKPOINT_DIR = "spark.checkpoint.dir"
HUB_NEIGHBORS = "spark.linkcast.hubNeighbors"
PARQUET_CODEC = "spark.sql.parquet.compression.codec"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SLICE_ROWS = "spark.linkcast.sliceRows"

_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = Lock()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice when splitting a hot key."""
    return int(spark.conf.get(SLICE_ROWS, "1000"))


def hub_neighbor_threshold(spark: SparkSession) -> int:
    """Return the neighbour count above which whole-graph searches do not traverse a vertex."""
    return int(spark.conf.get(HUB_NEIGHBORS, "128"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast threshold, in rows, for narrow tables that the library has counted."""
    return int(spark.conf.get(BROADCAST_ROWS, "200000"))


def sorted_table_codec(spark: SparkSession) -> str:
    """Return the Parquet compression codec for tables of sorted ids."""
    return spark.conf.get(PARQUET_CODEC, "zstd")


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as that query ends.

    Otherwise the files accumulate until the JVM garbage-collects the query plan. The setting is
    reference-counted and unset when the last thread exits this context.
    """
    with _cleanup_lock:
        is_managed = (
            spark in _cleanup_ref_counts
            or spark.conf.get(SHUFFLE_CLEANUP, None) is None
        )
        if is_managed:
            spark.conf.set(SHUFFLE_CLEANUP, True)
            _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP)
