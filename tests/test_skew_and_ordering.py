"""Skew handling distributes hot keys across tasks without changing results."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from linkcast.operators.ordering import number_rows, running_totals, top_n_per_group
from linkcast.operators.skew import HotKeys, tiled_join
from tests.support.tables import assert_same_rows, create_df, collect_rows

ROWS = [("hot" if n % 4 else f"cold{n % 100}", n) for n in range(600)] + [
    (None, 600),
    (None, 601),
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(spark, ROWS, "key string, value bigint").repartition(12, "value")


def group_values_by_key():
    return {
        key: [value for row_key, value in ROWS if row_key == key] for key, _ in ROWS
    }


def count_tasks_with_hot_key(df):
    hot_rows_df = df.withColumn("task", spark_partition_id()).filter("key = 'hot'")
    return hot_rows_df.select("task").distinct().count()


def test_only_skewed_keys_are_detected_as_hot(rows):
    assert len(HotKeys.of(rows, "key").salts) == 1
    assert HotKeys.of(rows, "value").split("value") is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, rows, how):
    lookup_df = create_df(
        spark, [("hot", 1), ("cold4", 2), ("other", 3)], "key string, label int"
    )
    salted_df = HotKeys.of(rows, "key").lookup(rows, lookup_df, "key", how=how)
    assert_same_rows(salted_df, collect_rows(rows.join(lookup_df, "key", how)))


def test_salting_distributes_duplicate_hot_rows_across_tasks(spark, rows):
    keys_df = rows.select("key")
    lookup_df = create_df(spark, [("hot", 1)], "key string, label int")
    assert count_tasks_with_hot_key(keys_df.join(lookup_df.hint("merge"), "key")) == 1
    salted_df = HotKeys.of(keys_df, "key").lookup(
        keys_df, lookup_df.hint("merge"), "key"
    )
    assert count_tasks_with_hot_key(salted_df) > 1


def test_tiled_join_distributes_many_to_many_join_across_tasks(rows):
    hot_keys = HotKeys.of(rows, "key")
    splits = hot_keys.split("key", by="value"), hot_keys.split("key", by="other")
    joined_df = tiled_join(rows, rows.toDF("key", "other"), ["key"], *splits)
    expected_count = sum(
        len(values) ** 2 for key, values in group_values_by_key().items() if key
    )
    assert joined_df.count() == joined_df.distinct().count() == expected_count
    assert count_tasks_with_hot_key(joined_df) == 3


def test_rows_are_numbered_across_tasks(rows):
    numbered_df = number_rows(rows, "number", [desc("value")], ["key"])
    expected = [
        (key, value, row_number)
        for key, values in group_values_by_key().items()
        for row_number, value in enumerate(reversed(values), start=1)
    ]
    assert_same_rows(numbered_df, expected)
    assert count_tasks_with_hot_key(numbered_df) > 1


def test_running_totals_accumulate_across_tasks(rows):
    input_df = rows.withColumn("other", col("value") * 7 % 100)
    totals_df = running_totals(
        input_df, {"value": F.sum, "other": F.max}, ["value"], ["key"]
    )
    expected = [
        (key, *totals)
        for key, values in group_values_by_key().items()
        for totals in zip(
            accumulate(values), accumulate((v * 7 % 100 for v in values), max)
        )
    ]
    assert_same_rows(
        totals_df.select("key", "running_value", "running_other"), expected
    )


@pytest.mark.parametrize("limit", [2, 1200])
def test_top_n_per_group_with_small_and_large_limits(spark, limit):
    numbers_df = spark.range(3000).selectExpr("id % 2 AS parity", "id")
    expected = [(n % 2, n, n // 2 + 1) for n in range(2 * limit)]
    assert_same_rows(top_n_per_group(numbers_df, limit, ["id"], ["parity"]), expected)
