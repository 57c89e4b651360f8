"""Tests that job cost scales with the size of the request, even without broadcast joins."""

import re
from pathlib import Path

import pytest

import linkcast as lc
from linkcast.algorithms.components import connected_components
from linkcast.algorithms.walks import hop_distances
from linkcast.sources.tables import read_table
from linkcast.stores.daily_table import DailyTable
from tests.support.tables import assert_same_rows, create_df, ids

SALT_ONLY_JOIN_PATTERN = re.compile(r"Join \[(_(salt|row|column)#\d+(, )?)+\]")


def create_disjoint_edges(spark):
    return spark.range(20_000).selectExpr("string(id) AS src", "string(-1 - id) AS dst")


def test_hop_distances_retains_edges_needed_by_slower_search(spark):
    leaves = [f"leaf{i}" for i in range(60)]
    tail = ["hub", "a", "b", "c"]
    edges = [*(("hub", leaf) for leaf in leaves), *zip(tail, tail[1:])]
    graph = lc.Neighborhoods(create_df(spark, edges, "src string, dst string"))
    positions = {
        **dict.fromkeys(leaves, -1),
        **{name: pos for pos, name in enumerate(tail)},
    }
    expected = [
        (src, dst, abs(pos - positions[src]))
        for src in ("hub", "c")
        for dst, pos in positions.items()
    ]
    assert_same_rows(hop_distances(graph, ids(spark, ["hub", "c"])), expected)


def test_daily_table_prunes_partitions_and_ignores_replayed_batches(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1, 2):
        table.append(
            spark.range(2).selectExpr("id", f"id + {batch_id} AS day"), batch_id
        )
    df = table.read([2, 9])
    assert_same_rows(df, [(0,), (1,)])
    assert all("/day=2/" in file for file in df.inputFiles())
