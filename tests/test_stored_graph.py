"""Bucketed graphs and SQL functions match the set-based reference scores and use the expected plans."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

import linkcast as lc
from linkcast.functions.measures import POOLED_SCORES, PUBLISHED_SCORES
from tests.support.graphs import SIMPLE_GRAPH, ReferenceGraph, generate_hub_graph
from tests.support.tables import assert_same_rows, create_df, ids, collect_rows

ALL_SCORES = [*POOLED_SCORES, *PUBLISHED_SCORES]
EDGES = generate_hub_graph(4)
REFERENCE_GRAPH = ReferenceGraph(EDGES)
SAMPLE_VERTICES = [
    "hub",
    "5000",
    "Hub",
    "1",
    "2",
    "3",
    "",
    "loop",
    "isle1",
    "isle3",
    "unknown",
    None,
]
PAIRS = (
    [(src, dst) for src in SAMPLE_VERTICES for dst in SAMPLE_VERTICES]
    + EDGES[::4]
    + [("hub", "7")] * 60
)
EXPECTED_SCORES = [(*pair, *REFERENCE_GRAPH.scores(*pair).values()) for pair in PAIRS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    graph_dir = tmp_path_factory.mktemp("graphs") / "it's stored"
    lc.StoredGraph.save(
        lc.Neighborhoods(create_df(spark, EDGES)), str(graph_dir), "edges", buckets=5
    )
    return graph_dir


def get_operators_between_scan_and_join(plan):
    """Yield the plan operators between each bucketed table scan and its nearest downstream join."""
    ancestors = []
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        ancestors = [
            (node_depth, node) for node_depth, node in ancestors if node_depth < depth
        ]
        if "Bucketed: " in line:
            yield " ".join(node for _, node in reversed(ancestors)).split("Join")[0]
        ancestors.append((depth, line))


def test_each_bucket_is_one_sorted_file_and_hub_spans_all_buckets(folder):
    buckets = [
        pq.read_table(file).to_pylist()
        for file in (folder / "adjacency").glob("part-*")
    ]
    assert len(buckets) == 5
    for rows in buckets:
        keys = [(row["id"], row["slice"]) for row in rows]
        assert keys == sorted(keys)
        assert (
            0
            < sum(row["id"] == "hub" for row in rows)
            < len(REFERENCE_GRAPH.of("hub")) / 2
        )


def test_extend_matches_full_rebuild(spark, folder, tmp_path):
    neighborhoods = lc.Neighborhoods(create_df(spark, EDGES[::2]))
    partial_graph = lc.StoredGraph.save(
        neighborhoods, str(tmp_path / "half"), "half", buckets=5
    )
    full_graph = partial_graph.extend(
        create_df(spark, EDGES[1::2]), str(tmp_path / "whole"), "whole"
    )
    for table_name in ("links", "vertices", "adjacency"):
        expected_df = spark.read.parquet(str(folder / table_name))
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "whole" / table_name)),
            collect_rows(expected_df),
        )
        assert len(list((tmp_path / "whole" / table_name).glob("part-*"))) == 5
    assert_same_rows(
        lc.score_pairs(full_graph, create_df(spark, PAIRS), ALL_SCORES), EXPECTED_SCORES
    )


def assert_stored_tables_match(spark, actual_dir, edges, expected_dir):
    """Assert that the tables in `actual_dir` match a full rebuild from `edges` in `expected_dir`."""
    lc.StoredGraph.save(
        lc.Neighborhoods(create_df(spark, edges)), str(expected_dir), "anew", buckets=5
    )
    for table_name in ("links", "vertices", "adjacency"):
        expected_df = spark.read.parquet(str(expected_dir / table_name))
        assert_same_rows(
            spark.read.parquet(str(actual_dir / table_name)), collect_rows(expected_df)
        )


def test_update_with_additions_and_removals_matches_full_rebuild(
    spark, folder, tmp_path
):
    hub_edges = [edge for edge in EDGES if "hub" in edge]
    loop_edges = [edge for edge in EDGES if "loop" in edge]
    removed = [
        *hub_edges[5:],
        *loop_edges,
        *EDGES[::7],
        *EDGES[::14],
        ("1", "unknown"),
        (None, "1"),
    ]
    added = [
        *EDGES[::21],
        *(("fresh", str(i)) for i in range(40)),
        ("2", "2"),
        ("2", "2"),
    ]
    expected_edges = [edge for edge in EDGES if edge not in removed] + added
    old_graph = lc.StoredGraph(spark, str(folder))
    new_graph = old_graph.update(
        create_df(spark, added),
        create_df(spark, removed),
        str(tmp_path / "new"),
        "changes",
    )

    assert_stored_tables_match(
        spark, tmp_path / "new", expected_edges, tmp_path / "anew"
    )
    reference = ReferenceGraph(expected_edges)
    assert len(reference.of("hub")) < len(REFERENCE_GRAPH.of("hub")) / 2
    expected_new_scores = [(*pair, *reference.scores(*pair).values()) for pair in PAIRS]
    assert_same_rows(
        lc.score_pairs(new_graph, create_df(spark, PAIRS), ALL_SCORES),
        expected_new_scores,
    )
    assert_same_rows(
        lc.score_pairs(old_graph, create_df(spark, PAIRS), ALL_SCORES), EXPECTED_SCORES
    )


def test_follow_applies_latest_change_per_edge_and_is_idempotent(spark, tmp_path):
    edges = [
        *[("a", "b")] * 3,
        ("b", "a"),
        *[("b", "c")] * 2,
        ("d", "d"),
        *[("a", "e")] * 2,
    ]
    changes = [
        (1, "a", "b", "remove", 1),
        (3, "b", "c", "add", 2),
        (2, "b", "c", "remove", 2),
        (4, "d", "d", "remove", 9),
        (5, "d", "d", "add", 3),
        *[(6, "c", "f", "add", 4)] * 2,
        (7, "a", "e", "mute", 5),
        (8, None, "e", "add", 6),
    ]
    rows = [(*change[:4], datetime(2025, 3, change[4]), None) for change in changes]
    schema = (
        "event_id long, src string, dst string, kind string, event_time timestamp_ntz"
    )
    events_df = spark.createDataFrame(rows, f"{schema}, relationship string")
    graph = lc.StoredGraph.save(
        lc.Neighborhoods(create_df(spark, edges)), f"{tmp_path}/old", "old", 5
    )
    expected_edges = [("b", "a"), ("b", "c"), ("c", "f"), *[("a", "e")] * 2]
    for version in ("once", "twice"):
        graph = graph.follow(events_df, str(tmp_path / version), version)
        assert_stored_tables_match(
            spark, tmp_path / version, expected_edges, tmp_path / "anew"
        )


def test_extend_rejects_mismatched_id_type_before_writing(spark, folder, tmp_path):
    numeric_edges_df = create_df(spark, [(1, 2)], "src bigint, dst bigint")
    with pytest.raises(TypeError, match="one type"):
        lc.StoredGraph(spark, str(folder)).extend(
            numeric_edges_df, str(tmp_path / "new"), "numeric"
        )
    assert not (tmp_path / "new").exists()


def test_recommend_links_accepts_stored_graph(spark, folder):
    graph = lc.StoredGraph(spark, str(folder))
    recommendations_df = lc.recommend_links(graph, ids(spark, ["1"]), ["cn"], "cn", 3)
    assert_same_rows(recommendations_df, REFERENCE_GRAPH.best("1", "cn", 3))


def test_empty_graph_can_be_stored(spark, tmp_path):
    graph = lc.StoredGraph.save(
        lc.Neighborhoods(create_df(spark, [])), str(tmp_path), "nothing"
    )
    assert_same_rows(
        lc.score_pairs(graph, create_df(spark, SIMPLE_GRAPH[:1]), ["cn"]),
        [("a", "b", 0)],
    )


def test_table_functions_accept_literals_numeric_ids_and_custom_measures(spark):
    edges = create_df(spark, [(1, 2), (2, 3), (3, 4)], "src bigint, dst bigint")
    custom_measure = lc.Measure("not shared", "src_k + dst_k - 2 * cn")
    lc.register_table_functions(
        lc.Neighborhoods(edges), ["CN", custom_measure], prefix="path_"
    )
    scores_df = spark.sql("SELECT * FROM path_link_scores(1, 3)")
    assert [row.asDict() for row in scores_df.collect()] == [{"CN": 1, "not shared": 1}]
