"""Tests for one-to-one matching of duplicate rows and exact single-pass subtotals."""

import random

import pytest

from linkcast import cli
from linkcast.operators.churn import churn_cube
from linkcast.plans.edge_files import reconcile_edge_files
from linkcast.plans.maintenance import link_churn_report
from linkcast.sources.tables import STREAM_SCHEMAS
from tests.support.tables import assert_same_rows, create_df, write_table

EDGE_SCHEMA = STREAM_SCHEMAS["graph_edges"]


def test_reconciles_crawl_with_stored_table(spark, tmp_path):
    crawl, table, output = (
        str(tmp_path / name) for name in ("crawl.csv", "edges.parquet", "out")
    )
    csv_lines = [
        "src,dst,count",
        "a,b,7",
        "a,b,7",
        "a,b,007",
        "b,a",
        'b,a,""',
        *["c,c,1"] * 2,
        "d,,1",
    ]
    stored_rows = [
        ("a", "b", "7"),
        *[("b", "a", None), ("e", "a", "2")] * 2,
        (None, "a", "1"),
    ]
    (tmp_path / "crawl.csv").write_text("\n".join(csv_lines))
    write_table(tmp_path / "edges.parquet", stored_rows, EDGE_SCHEMA)

    cli.main(["reconcile", "--edges", crawl, "--table", table, "--output", output])
    assert_same_rows(
        reconcile_edge_files(spark, crawl, table, output),
        [
            ("a", "b", 1, 2, 0, "differs"),
            ("b", "a", 2, 0, 0, "equal"),
            ("c", "c", 0, 2, 0, "crawl_only"),
            ("e", "a", 0, 0, 2, "stored_only"),
        ],
    )
    unmatched = [("a", "b", "7"), ("a", "b", "007"), *[("c", "c", "1")] * 2]
    assert_same_rows(spark.read.parquet(f"{output}/crawl_only"), unmatched)
    assert_same_rows(spark.read.parquet(f"{output}/stored_only"), [("e", "a", "2")] * 2)

    write_table(tmp_path / "edges.parquet", [], EDGE_SCHEMA)
    with pytest.raises(FileExistsError, match="other input"):
        reconcile_edge_files(spark, crawl, table, output)


def test_cube_distinguishes_subtotals_from_null_values(spark):
    events = [
        (1, "a", "b", None),
        (1, "a", "b", None),
        (2, "a", "b", "add"),
        (3, "c", "c", "add"),
    ]
    schema = "event_id bigint, src string, dst string, kind string"
    report = churn_cube(
        create_df(spark, [*events, (4, "z", None, "add")], schema), ["kind"]
    )
    assert_same_rows(
        report, [(0, None, 1, 1, 2), (0, "add", 2, 2, 3), (1, None, 3, 2, 3)]
    )
    assert churn_cube(create_df(spark, [], schema), ["kind"]).isEmpty()
