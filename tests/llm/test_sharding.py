"""Test that shards are balanced and ordered, with contiguous slots."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from linkcast.llm.sharding import assign_shards, split_into_blocks, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, create_df, collect_rows


def assert_contiguous_slots(rows):
    counts = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


@pytest.mark.parametrize("shards, tolerance", [(1, 0), (2, 0), (7, 0), (7, 0.05)])
def test_shard_boundaries_are_within_tolerance_with_hot_key(spark, shards, tolerance):
    rng = random.Random(shards)
    keys = [
        None,
        -(1 << 63),
        (1 << 63) - 1,
        *[5] * 300,
        *(rng.getrandbits(20) for _ in range(500)),
    ]
    rows = [(key, i, rng.randint(1, 60)) for i, key in enumerate(keys)]
    df = create_df(spark, rows, "key bigint, tie bigint, weight bigint")
    sort_keys = [col("key"), col("tie")]
    result = assign_shards(df, shards, col("weight"), sort_keys, tolerance).collect()

    assert_contiguous_slots(result)
    sorted_rows = sorted(result, key=lambda row: (row["shard"], row["slot"]))
    assert [tuple(row)[:3] for row in sorted_rows] == [rows[0], *sorted(rows[1:])]
    target_weight = sum(weight for *_, weight in rows) / shards
    for shard in range(shards):
        cumulative_weight = sum(row["weight"] for row in result if row["shard"] < shard)
        assert abs(cumulative_weight - shard * target_weight) <= max(
            tolerance * target_weight, 60 / 2
        )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [*make_edge_case_rows(), *[(None, "no id", "en", "web")] * 3]
    sharded_df = assign_shards(with_conflicting_columns(documents(spark, rows)), 4)
    result = sharded_df.collect()
    assert_contiguous_slots(result)
    assert_same_rows([tuple(row)[:4] for row in result], rows)
    assert len({row["shard"] for row in result if row["doc_id"] is None}) == 1
    assert sharded_df.columns[4:] == CONFLICTING_COLUMNS
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS[2:]} == {"own"}


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(documents(spark, []), 3).select("shard", "slot").collect() == []
    )


def test_rows_are_shuffled_once_and_written_by_shard(spark, tmp_path, capsys):
    df = create_df(spark, [(i, "t") for i in range(40)], "doc_id int, text string")
    sharded_df = assign_shards(df, 4)
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.groupBy("shard").count(), [(shard, 10) for shard in range(4)]
    )


def test_blocks_respect_size_limit_and_cover_all_rows(spark):
    blocks = [
        collect_rows(b)
        for b in split_into_blocks(spark.range(50), lit(2), [col("id")], 30)
    ]
    assert max(map(len, blocks)) <= 15
    assert sorted(sum(blocks, [])) == [(value,) for value in range(50)]
