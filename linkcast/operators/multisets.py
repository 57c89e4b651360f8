"""Multiset difference and intersection of two tables, preserving duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.frames import (
    column_named,
    require_columns,
    union_by_name,
    total,
)
from linkcast.settings import shuffle_partitions, slice_rows
from linkcast.sources.scratch import materialize


class Reconciliation:
    """One-to-one row reconciliation of two tables, using null-safe equality.

    The results are equivalent to ``EXCEPT ALL`` in both directions and ``INTERSECT ALL``. Each of
    those shuffles both tables and writes all duplicates of a row in a single task. This class
    counts rows in one shuffle and spreads heavily duplicated rows across many tasks.

    ``counts`` holds each distinct ``row`` with its ``matched``, ``left_only`` and ``right_only``
    counts.
    """

    def __init__(self, left: DataFrame, right: DataFrame):
        require_columns(right, "the rows on the right", *left.columns)
        aliases = [f"column{i}" for i in range(len(left.columns))]
        tagged_dfs = (
            df.select(*map(column_named, left.columns), lit(1)).toDF(*aliases, side)
            for df, side in ((left, "on_left"), (right, "on_right"))
        )
        row_struct = struct(
            *(col(alias).alias(name) for alias, name in zip(aliases, left.columns))
        )
        row_counts = (
            union_by_name(*tagged_dfs)
            .groupBy(*aliases)
            .agg(total("on_left"), total("on_right"))
        )
        self.counts = materialize(
            row_counts.withColumn("row", row_struct).selectExpr(
                "row",
                "least(on_left, on_right) AS matched",
                "greatest(on_left - on_right, 0) AS left_only",
                "greatest(on_right - on_left, 0) AS right_only",
            )
        )

    def left_only(self) -> DataFrame:
        """Return ``left EXCEPT ALL right``."""
        return self._copies("left_only")

    def right_only(self) -> DataFrame:
        """Return ``right EXCEPT ALL left``."""
        return self._copies("right_only")

    def matched(self) -> DataFrame:
        """Return ``left INTERSECT ALL right``."""
        return self._copies("matched")

    def by_edge(self, left_label: str, right_label: str) -> DataFrame:
        """Return the matched, left-only and right-only row counts and ``status`` per ``src, dst``.

        The status is ``equal``, ``differs``, or ``<label>_only`` if only that side has the edge.
        """
        count_columns = ("matched", "left_only", "right_only")
        status = (
            when(expr("left_only + right_only = 0"), "equal")
            .when(expr("matched + right_only = 0"), f"{left_label}_only")
            .when(expr("matched + left_only = 0"), f"{right_label}_only")
            .otherwise("differs")
        )
        return (
            self.counts.groupBy(*(f"row.{endpoint}" for endpoint in ENDPOINT_COLUMNS))
            .agg(*map(total, count_columns))
            .withColumn("status", status)
            .toDF(
                *ENDPOINT_COLUMNS,
                "matched_rows",
                f"{left_label}_only_rows",
                f"{right_label}_only_rows",
                "status",
            )
        )

    def _copies(self, count_column: str) -> DataFrame:
        spark = self.counts.sparkSession
        slice_size = slice_rows(spark)
        row_counts = self.counts.selectExpr("row", f"{count_column} AS copies")
        slices = (
            row_counts.filter(col("copies") > slice_size)
            .selectExpr("row", f"explode(sequence(copies, 1, -{slice_size})) AS copies")
            .repartition(shuffle_partitions(spark), "row", "copies")
        )
        return (
            union_by_name(
                row_counts.filter(col("copies").between(1, slice_size)), slices
            )
            .selectExpr("row", f"explode(sequence(1, least(copies, {slice_size})))")
            .select("row.*")
        )
