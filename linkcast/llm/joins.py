"""Joins against narrow materialized tables: broadcast if the row count allows, otherwise salted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linkcast.operators.skew import (
    HotKeys,
    Split,
    fits_broadcast,
    estimate_key_counts,
    salted_join,
)
from linkcast.settings import slice_rows
from linkcast.sources.scratch import materialize

# Multiplied by a hot key's number of salt buckets to give a placeholder for its row count.
_HOT_KEY_COUNT_OFFSET = 1 << 32
# Every shingle of templated text becomes a hot key. This cap limits the broadcast to 4 MB.
_MAX_HOT_KEYS = 1 << 18


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` that has one row per ``key``.

    If the lookup table is too large to broadcast, hot keys are salted by the ``salt_by`` column.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(
        df, lookup_df, [key], HotKeys.of(df, key).split(key, by=salt_by), how
    )


def filter_duplicate_keys(df: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Return the rows whose ``key`` is duplicated, with its count in ``holders``, in one shuffle.

    Hot keys are salted by ``salt_by``. Their count is a placeholder that is only meaningful for
    ranking, and exceeds that of every non-hot key.
    """
    spark = df.sparkSession
    frequent_keys = estimate_key_counts(df, key).filter(
        col("count") > slice_rows(spark)
    )
    hot_keys = materialize(
        frequent_keys.orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .toDF("_hash", "_rough")
    )
    if hot_keys.isEmpty():
        with_counts = df.withColumn("holders", count("*").over(Window.partitionBy(key)))
    else:
        with_estimates = df.withColumn("_hash", xxhash64(key)).join(
            broadcast(hot_keys), "_hash", "left"
        )
        split = Split.sized(spark, zeroifnull("_rough"), by=salt_by)
        rows_in_bucket = count("*").over(Window.partitionBy(key, split.salt()))
        key_count = when(
            col("_ways") > 1, col("_ways") * _HOT_KEY_COUNT_OFFSET
        ).otherwise(rows_in_bucket)
        with_counts = with_estimates.withColumn("_ways", split.ways).withColumn(
            "holders", key_count
        )
    return with_counts.filter("holders > 1").select(*df.columns, "holders")


def document_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. Duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("hash")
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name
