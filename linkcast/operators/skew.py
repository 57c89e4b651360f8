"""Skew-resistant joins that stay balanced when one key holds a large share of the rows.

A hot key's rows are distributed over several salts, and the matching rows on the other side are
replicated once per salt. Other keys keep a single salt, so they add no overhead. Adaptive query
execution (AQE) cannot replace this: it sees only input size, not join output size, and it skips
skew handling when an aggregation reuses the join's shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from linkcast.operators.frames import column_named, union_by_name
from linkcast.settings import max_broadcast_rows, shuffle_partitions, slice_rows

MAX_HOT_KEYS = 1024
_SALTS_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
_MAX_IN_LIST_IDS = 200


@dataclass(frozen=True)
class Split:
    """Salting strategy for one side of a join.

    ``ways`` is the number of salts and may depend only on the join keys. ``by`` is any integer
    expression that varies among the rows of one key and is deterministic across task retries.
    """

    ways: Column
    by: Column

    @classmethod
    def sized(cls, spark: SparkSession, row_count: Column, by: str) -> Split:
        """Create a split for keys whose ``row_count`` is known on both sides of the join."""
        num_salts = least(ceil(row_count / slice_rows(spark)), lit(_max_salts(spark)))
        return cls(greatest(num_salts, lit(1)).cast("int"), F.hash(by))

    @classmethod
    def evenly(cls, spark: SparkSession, by: str) -> Split:
        """Create a split that distributes every key across all partitions."""
        return cls(lit(_max_salts(spark)), F.hash(by))

    @classmethod
    def single(cls, by: str) -> Split:
        """Create a split with one salt per key.

        The salt is not a literal, because Spark would constant-fold it and add an extra shuffle.
        """
        return cls(lit(1), F.hash(by))

    def salt(self) -> Column:
        """Return the salt expression for the skewed side of the join."""
        # A nullable join key would be evaluated a second time for the inferred null filter.
        return coalesce(pmod(self.by, self.ways), lit(0))

    def every_salt(self) -> Column:
        """Return an expression that explodes the replicated side into one row per salt."""
        return explode(sequence(lit(0), self.ways - 1))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    split: Split | None,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join a skewed DataFrame (``left``) to one with few rows per key.

    If ``tasks`` is set, use a sort-merge join with that many partitions, regardless of input size.
    """
    if split is None:
        if tasks:
            left, right = (
                df.repartition(tasks, *on).hint("merge") for df in (left, right)
            )
        return left.join(right, list(on), how)
    _require_same_types(left, right, on)
    left = left.withColumn("_salt", split.salt())
    right = right.withColumn("_salt", split.every_salt())
    return salted_join(left, right, [*on, "_salt"], None, how, tasks).drop("_salt")


def salted_distinct_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    split: Split | None,
    tasks: int,
) -> DataFrame:
    """Deduplicate ``left`` and run an inner :func:`salted_join`, shuffling ``left`` only once.

    ``split`` must assign the same salt to duplicate rows.
    """
    if split is None:
        left, right = (df.repartition(tasks, *on) for df in (left, right))
        return left.distinct().join(right.hint("merge"), list(on))
    _require_same_types(left, right, on)
    left = left.withColumn("_salt", split.salt())
    right = right.withColumn("_salt", split.every_salt())
    return salted_distinct_join(left, right, [*on, "_salt"], None, tasks).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    split_left: Split | None = None,
    split_right: Split | None = None,
) -> DataFrame:
    """Run a high fan-out inner join, partitioned into tiles of similar output size.

    The partition count is fixed, or Spark would coalesce the tiles because their input is small.
    """
    _require_same_types(left, right, on)
    if split_left and split_right:
        # Each extra tile replicates rows, so cap the tiles per key by the available parallelism.
        max_left_salts = ceil(_max_salts(left.sparkSession) / split_right.ways).cast(
            "int"
        )
        split_left = Split(least(split_left.ways, max_left_salts), split_left.by)
        # Broadcasting either side, however small, would defeat its salting.
        right = right.hint("merge")
    salt_cols = []
    if split_left:
        left = left.withColumn("_row", split_left.salt())
        right = right.withColumn("_row", split_left.every_salt())
        salt_cols.append("_row")
    if split_right:
        left = left.withColumn("_column", split_right.every_salt())
        right = right.withColumn("_column", split_right.salt())
        salt_cols.append("_column")
    left = left.repartition(shuffle_partitions(left.sparkSession), *on, *salt_cols)
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent key values, each mapped to the number of salts it needs.

    At most :data:`MAX_HOT_KEYS` are kept, so any key beyond that holds under 0.1% of the rows. Hot
    keys only affect how work is distributed: results are the same whichever keys are listed.
    """

    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> HotKeys:
        """Detect hot keys from sampled counts, pooling the values of all given columns."""
        return cls._heaviest(estimate_key_counts(df, *columns))

    @classmethod
    def from_counts(cls, counts_df: DataFrame, key_col: str, count_col: str) -> HotKeys:
        """Detect hot keys from precomputed counts."""
        return cls._heaviest(
            counts_df.select(xxhash64(key_col), col(count_col).alias("count"))
        )

    @classmethod
    def _heaviest(cls, counts_df: DataFrame) -> HotKeys:
        spark = counts_df.sparkSession
        min_rows = slice_rows(spark)
        top_keys = (
            counts_df.filter(f"count > {min_rows}")
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        rows_per_salt = max(
            [min_rows, *(count / _max_salts(spark) for _, count in top_keys)]
        )
        return cls(
            {
                key: math.ceil(count / rows_per_salt)
                for key, count in top_keys
                if count > rows_per_salt
            }
        )

    def __or__(self, other: HotKeys) -> HotKeys:
        keys = {**self.salts, **other.salts}
        return HotKeys(
            {key: max(self.salts.get(key, 1), other.salts.get(key, 1)) for key in keys}
        )

    def split(self, *keys: str, by: str | Column | None = None) -> Split | None:
        """Return a split that salts rows whose ``keys`` are all hot, or ``None`` if no key is hot.

        Without ``by``, the salt comes from the partition id, which also spreads duplicate rows.
        """
        if not self.salts:
            return None
        salt_counts = [expr(self.ways_sql(key)) for key in keys]
        salt_source = spark_partition_id() if by is None else F.hash(by)
        return Split(
            salt_counts[0] if len(salt_counts) == 1 else least(*salt_counts),
            salt_source,
        )

    def ways_sql(self, key: str) -> str:
        """Return a SQL expression for the number of salts assigned to the value of ``key``."""
        if not self.salts:
            return "1"
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.salts)
        entries = ", ".join(
            f"{key_hash}L, {num_salts}" for key_hash, num_salts in self.salts.items()
        )
        return f"IF(xxhash64({key}) IN ({hashes}), map({entries})[xxhash64({key})], 1)"

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        *keys: str,
        how: str = "inner",
        join: Callable[..., DataFrame] = salted_join,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df``, which is skewed on these hot keys, to a ``lookup_df`` with few rows per key.

        The salt hashes the partition id, which spreads duplicate rows, and the row's other id
        columns, which spread rows already partitioned by the join key. ``by`` adds more columns.
        """
        if not self.salts:
            return join(df, lookup_df, keys, None, how)
        dtypes = dict(df.dtypes)
        hash_cols = [
            name
            for name in dtypes
            if name not in keys and dtypes[name] == dtypes[keys[0]]
        ]
        hash_cols += [name for name in by if name not in hash_cols]
        salt_source = F.hash(spark_partition_id(), *map(column_named, hash_cols))
        return join(df, lookup_df, keys, self.split(*keys, by=salt_source), how)


def estimate_key_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Estimate ``key_hash, count`` for the values in ``columns``.

    The sample is large enough to detect any key with at least ``slice_rows`` rows.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows(df.sparkSession))
    sample = df.select(*columns).sample(fraction=fraction, seed=0)
    hashes = sample.select(explode(array(*map(xxhash64, columns))).alias("key_hash"))
    return hashes.groupBy("key_hash").agg((F.count("*") / fraction).alias("count"))


def split_by_hot_keys(
    df: DataFrame, *keys: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into non-hot and hot rows by the composite key ``keys``."""
    keyed_df = df.withColumn("_key", xxhash64(*keys))
    is_hot = expr(HotKeys.of(keyed_df, "_key").ways_sql("_key")) > 1
    return keyed_df.filter(~is_hot).drop("_key"), keyed_df.filter(is_hot).drop("_key")


def deduplicate_hot_rows(df: DataFrame) -> DataFrame:
    """Deduplicate only very frequent rows, so that equal rows can share a task without skew."""
    non_hot_df, hot_df = split_by_hot_keys(df, *map(column_named, df.columns))
    return union_by_name(non_hot_df, hot_df.distinct())


def fits_broadcast(df: DataFrame) -> bool:
    """Check by row count whether a narrow, materialized DataFrame is small enough to broadcast."""
    return df.count() <= max_broadcast_rows(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough."""
    return broadcast(df) if fits_broadcast(df) else df


def make_id_filter(
    ids_df: DataFrame, *columns: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows where any of ``columns`` matches an ``id`` in ``ids_df``.

    ``ids_df`` should be materialized. A small id set becomes an IN predicate pushed down to the
    scan, which avoids a shuffle and allows data skipping on sorted tables. With a larger set, a
    row may be returned once per matching column.
    """
    distinct_ids = ids_df.select("id").dropna().distinct()
    id_values = [row.id for row in distinct_ids.take(_MAX_IN_LIST_IDS + 1)]
    if len(id_values) <= _MAX_IN_LIST_IDS and all(
        isinstance(value, str | int) for value in id_values
    ):
        return lambda df: df.filter(
            reduce(or_, (col(column).isin(id_values) for column in columns))
        )
    can_broadcast = fits_broadcast(ids_df)

    def semi_join_ids(df: DataFrame, column: str) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(distinct_ids.toDF(column)), column, "left_semi")
        df = apply_bloom_filter(df, column, ids_df)
        return HotKeys.of(df, column).lookup(
            df, distinct_ids.toDF(column), column, how="left_semi"
        )

    return lambda df: union_by_name(*(semi_join_ids(df, column) for column in columns))


def make_approx_id_filter(
    ids_df: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Build an approximate :func:`make_id_filter` for prefiltering a join input.

    The filter never shuffles its input, but may keep false positives.
    """
    return (
        make_id_filter(ids_df, column)
        if fits_broadcast(ids_df)
        else lambda df: apply_bloom_filter(df, column, ids_df)
    )


def apply_bloom_filter(df: DataFrame, column: str, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` passes a Bloom filter of ``ids_df``.

    The Bloom filter is sized to the broadcast limit.
    """
    num_words = max_broadcast_rows(df.sparkSession)
    if not num_words or df.select(column).dtypes[0][1] != dict(ids_df.dtypes)["id"]:
        return df

    def word_index(key: str) -> Column:
        return expr(f"pmod(xxhash64({key}), {num_words})")

    def bit_mask(key: str) -> Column:
        return expr(
            " | ".join(f"shiftleft(1L, int(xxhash64({key}) >>> {n}))" for n in (52, 58))
        )

    bloom_df = ids_df.groupBy(word_index("id").alias("_word")).agg(
        bit_or(bit_mask("id")).alias("_bits")
    )
    might_contain = (col("_word") == word_index(column)) & (
        col("_bits").bitwiseAND(bit_mask(column)) == bit_mask(column)
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def _max_salts(spark: SparkSession) -> int:
    return _SALTS_PER_PARTITION * shuffle_partitions(spark)


def _require_same_types(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    """Raise ``TypeError`` if a join key's type differs between the two sides.

    Equal values of different types hash differently, so their salts would not match.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in on:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"ids must have one type, not {left_types[key]} and {right_types[key]}"
            )
