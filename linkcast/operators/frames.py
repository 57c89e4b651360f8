"""Small DataFrame helpers shared by the operators."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit


def require_columns(df: DataFrame, label: str, *columns: str) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing any of the columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{label} need the column(s) {missing}, but have only {df.columns}"
        )


def column_named(name: str) -> Column:
    """Return a column reference, quoting the name so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def total(name: str) -> Column:
    """Sum a column and keep its name, returning 0 if there are no non-null values."""
    return expr(f"coalesce(sum({name}), 0) AS {name}")


def build_report_spine(
    spark: SparkSession, name: str, values: Sequence[int | str]
) -> DataFrame:
    """Return one row per value, so that a report includes groups that have no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )
