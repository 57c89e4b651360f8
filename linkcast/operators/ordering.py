"""Row numbers, running totals and top-N rows for groups that are too large for one task.

A regular window sends each group to a single task. These operators range-partition the rows
instead, and offset each partition using a small table of subtotals from the preceding ones.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from linkcast.operators.frames import union_by_name
from linkcast.operators.skew import HotKeys
from linkcast.settings import shuffle_partitions
from linkcast.sources.scratch import materialize

Order = Sequence[Column | str]


def number_rows(
    df: DataFrame,
    name: str,
    order: Order,
    group_cols: Sequence[str] = (),
    start: int = 1,
    ranges: int | None = None,
) -> DataFrame:
    """Add the column ``name``, which numbers each group's rows from ``start`` in ``order``.

    ``ranges`` is the number of range partitions; by default, at most the shuffle partition count.
    """
    partitioned = _range_partition_and_sort(df, order, group_cols, ranges)
    range_stats = partitioned.groupBy(*group_cols, "_range").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    preceding_rows = coalesce(
        F.sum("_rows").over(_preceding_ranges_window(group_cols)), lit(0)
    )
    join_key = struct(*group_cols, "_range").alias("_span")
    offsets = range_stats.select(
        join_key, (preceding_rows + start - col("_first")).alias("_shift")
    )
    # Without groups there is only one offset per partition, so broadcasting is safe. With groups,
    # Spark picks the join strategy from the materialized size.
    offsets = materialize(offsets) if group_cols else broadcast(offsets)
    row_number = (col("_place") + col("_shift")).alias(name)
    return (
        partitioned.select("*", join_key)
        .join(offsets, "_span")
        .select(*df.columns, row_number)
    )


def number_rows_with_skew(
    df: DataFrame, name: str, order: Order, group_cols: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Like :func:`number_rows`, given the ``hot`` keys of the first column in ``group_cols``.

    Only rows with a hot key are range-partitioned. All other groups use a regular window.
    """
    if not group_cols:
        return number_rows(df, name, order)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order))
        .cast("long")
    )
    split = hot.split(group_cols[0])
    if split is None:
        return df.withColumn(name, row_number)
    df = materialize(df)
    hot_df = number_rows(df.filter(split.ways > 1), name, order, group_cols)
    return df.filter(split.ways == 1).withColumn(name, row_number).unionByName(hot_df)


def running_totals(
    df: DataFrame,
    aggs: Mapping[str, Callable[[str], Column]],
    order: Order,
    group_cols: Sequence[str] = (),
    up_to: int = 0,
) -> DataFrame:
    """Add ``running_<column>`` over each group's rows up to and including the current row.

    ``aggs`` maps columns to associative aggregate functions: ``sum``, ``min`` or ``max``.
    With ``up_to=-1`` the window frame ends at the previous row.
    """
    partitioned = _range_partition_and_sort(df, order, group_cols)
    subtotals = partitioned.groupBy(*group_cols, "_range").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )
    preceding_totals = subtotals.withColumns(
        {
            name: agg_fn(name).over(_preceding_ranges_window(group_cols))
            for name, agg_fn in aggs.items()
        }
    ).dropna(how="all", subset=list(aggs))
    window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(asc_nulls_first("_place"))
        .rowsBetween(Window.unboundedPreceding, up_to)
    )
    running_cols = {
        f"running_{name}": agg_fn(name).over(window) for name, agg_fn in aggs.items()
    }
    return (
        union_by_name(partitioned, preceding_totals)
        .repartitionById(shuffle_partitions(df.sparkSession), "_range")
        .withColumns(running_cols)
        .filter("_place IS NOT NULL")
        .drop("_range", "_place")
    )


def running_totals_with_skew(
    df: DataFrame,
    aggs: Mapping[str, Callable[[str], Column]],
    order: Order,
    group_col: str,
    hot: HotKeys,
    up_to: int = 0,
) -> DataFrame:
    """Apply :func:`running_totals` to the ``hot`` groups and a regular window to all others."""
    window = (
        Window.partitionBy(group_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, up_to)
    )
    running_cols = {
        f"running_{name}": agg_fn(name).over(window) for name, agg_fn in aggs.items()
    }
    split = hot.split(group_col)
    if split is None:
        return df.withColumns(running_cols)
    df = materialize(df)
    hot_df = running_totals(df.filter(split.ways > 1), aggs, order, [group_col], up_to)
    return df.filter(split.ways == 1).withColumns(running_cols).unionByName(hot_df)


def top_n_per_group(
    df: DataFrame,
    limit: int,
    order: Order,
    group_cols: Sequence[str] = (),
    name: str = "link_rank",
) -> DataFrame:
    """Return each group's first ``limit`` rows in ``order``, ranked from 1 in the column ``name``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit before the window shuffle, so hot
    groups cause no skew. Larger limits fall back to :func:`number_rows`.
    """
    if not group_cols:
        df = df.orderBy(*order).limit(limit)
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        ranked = df.withColumn(name, row_number)
    else:
        ranked = number_rows(df, name, order, group_cols)
    return ranked.filter(col(name) <= limit).withColumn(name, col(name).cast("long"))


def _range_partition_and_sort(
    df: DataFrame, order: Order, group_cols: Sequence[str], ranges: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df``, materializing it because the range bounds are sampled."""
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sort_keys = [*group_cols, *order]
    if ranges is None:
        return materialize(df.orderBy(*sort_keys).withColumns(position_cols))
    sorted_df = df.repartitionByRange(ranges, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return materialize(sorted_df.withColumns(position_cols))


def _preceding_ranges_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over preceding subtotals. A group has at most one per partition."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
