"""Multi-pass execution for steps whose intermediate data far exceeds their input and output.

Such a step processes one hash bucket of its keys at a time. Only the result of each pass is kept,
so the disk holds the shuffle files of one pass at a time. The task count scales with the row count
to avoid spills.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from linkcast.operators.frames import union_by_name
from linkcast.operators.skew import split_by_hot_keys
from linkcast.settings import slice_rows
from linkcast.sources.scratch import materialize_step

Step = Callable[[DataFrame], DataFrame]

# Each pass rescans the tables it joins, so an unbounded pass count would take quadratic time.
MAX_PASSES = 8
_SLICES_PER_PASS = 20_000
_SLICES_PER_TASK = 250


def pass_count(
    spark: SparkSession, num_rows: float, max_passes: int = MAX_PASSES
) -> int:
    """Return the number of passes for a step with about ``num_rows`` narrow intermediate rows."""
    return min(max_passes, int(num_rows // (_SLICES_PER_PASS * slice_rows(spark))) + 1)


def task_count(spark: SparkSession, num_rows: float) -> int:
    """Return the number of tasks needed to aggregate or sort ``num_rows`` rows in memory."""
    return int(num_rows // (_SLICES_PER_TASK * slice_rows(spark))) + 1


def aggregate_in_tasks(
    df: DataFrame, key_cols: Sequence[Column | str], num_rows: int, agg_fn: Step
) -> DataFrame:
    """Apply ``agg_fn``, an aggregation by ``key_cols``, to about ``num_rows`` stored rows.

    Map-side partial aggregation holds all keys of a file split in one task, and saves little when
    most keys have few rows. The rows are repartitioned into tasks of bounded size instead; only
    hot keys are aggregated map-side.
    """
    num_tasks = task_count(df.sparkSession, num_rows)
    if num_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return agg_fn(df)
    cold_df, hot_df = split_by_hot_keys(df, *key_cols)
    return union_by_name(
        agg_fn(cold_df.repartition(num_tasks, *key_cols)), agg_fn(hot_df)
    )


def run_in_passes(
    df: DataFrame, key_col: str, num_passes: int, step: Step
) -> DataFrame:
    """Apply ``step`` to one hash bucket of ``key_col`` at a time. Keys must be independent."""
    if num_passes == 1:
        return step(df)
    bucket = pmod(xxhash64(lit("pass"), key_col), lit(num_passes))
    batches = (df.filter(bucket == i) for i in range(num_passes))
    return union_by_name(
        *(materialize_step(df.sparkSession, partial(step, batch)) for batch in batches)
    )
