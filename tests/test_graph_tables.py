"""Tests for graph construction, vertex indexing and neighborhoods."""

import pytest

import linkcast as lc
from tests.support.graphs import MULTIGRAPH, EDGE_CASE_IDS, SIMPLE_GRAPH
from tests.support.tables import assert_same_rows, create_df, ids


def test_endpoint_vertices_deduplicates_by_default(spark):
    edges = create_df(spark, [*MULTIGRAPH, ("9", None)])
    assert lc.endpoint_vertices(edges, distinct=False).count() == 13
    assert_same_rows(
        lc.endpoint_vertices(edges), [("1",), ("10",), ("2",), ("3",), ("9",)]
    )


def test_degrees_counts_all_endpoints_and_distinct_neighbors(spark):
    expected = [("1", 2, 1), ("10", 2, 1), ("2", 5, 3), ("3", 3, 2)]
    assert_same_rows(lc.degrees(create_df(spark, MULTIGRAPH)), expected)


def test_neighbors_prunes_columns_and_pushes_down_vertex_filter(
    spark, awkward_dir, capsys
):
    edges = spark.read.parquet(f"{awkward_dir}/graph_edges.parquet")
    lc.neighbors(edges, of="3").explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<src:string,dst:string>" in plan
    assert "Or(EqualTo(src,3),EqualTo(dst,3))" in plan


def test_neighbors_of_one_vertex(spark):
    edges = create_df(spark, MULTIGRAPH)
    assert_same_rows(lc.neighbors(edges, of="3"), [("3", "2"), ("3", "3")])
    assert lc.neighbors(edges, of="unknown").isEmpty()


def test_build_graph_drops_null_ids_and_deduplicates_vertices(spark):
    people = [
        ("a", "Ann"),
        ("a", None),
        ("a", "Anna"),
        ("b", None),
        ("c", "Cy"),
        (None, "Nobody"),
    ]
    edges = create_df(spark, [("a", "b"), ("a", "b"), ("a", None), ("a", "undeclared")])
    graph = lc.build_graph(edges, create_df(spark, people, "id string, name string"))
    assert_same_rows(graph.vertices, [("a", "Anna"), ("b", None), ("c", "Cy")])
    assert_same_rows(graph.triplets(), [("a", "b", "Anna", None)] * 2)


def test_empty_graph_has_expected_columns(spark):
    triplets = lc.build_graph(
        create_df(spark, []), create_df(spark, [], "id string, age int")
    ).triplets()
    assert triplets.columns == ["src", "dst", "src_age", "dst_age"]
    assert triplets.isEmpty()


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="dst"):
        lc.build_graph(create_df(spark, [], "src string, target string"))
    with pytest.raises(ValueError, match="id"):
        lc.build_graph(
            create_df(spark, SIMPLE_GRAPH), create_df(spark, [], "name string")
        )


def test_graph_can_be_cached_and_saved_but_not_overwritten(spark, tmp_path):
    graph = lc.build_graph(
        create_df(spark, SIMPLE_GRAPH), ids(spark, "abcdefg")
    ).persist()
    assert graph.edges.is_cached and graph.vertices.is_cached
    graph.save(str(tmp_path))
    assert not graph.unpersist().edges.is_cached

    stored = lc.PropertyGraph.load(spark, str(tmp_path))
    assert_same_rows(stored.edges, SIMPLE_GRAPH)
    assert stored.vertices.count() == 7
    with pytest.raises(FileExistsError):
        graph.save(str(tmp_path))


@pytest.mark.parametrize("partitions", [1, 7])
def test_vertex_index_is_dense_and_in_code_point_order(spark, partitions):
    names = [*EDGE_CASE_IDS, *map(str, range(200))]
    index = lc.vertex_index(
        ids(spark, [*names, *names[::3], None]).repartition(partitions)
    )
    assert_same_rows(index, [(name, vid) for vid, name in enumerate(sorted(names))])


def test_edge_encoding_round_trip(spark):
    edges = create_df(spark, MULTIGRAPH).selectExpr("*", "'5' AS count")
    index = lc.vertex_index(lc.endpoint_vertices(edges, distinct=False))
    expected_index = [("1", 0), ("10", 1), ("2", 2), ("3", 3)]
    assert_same_rows(
        lc.vertex_dictionary(lc.encode_edges(edges, index)), expected_index
    )
    decoded = (
        lc.indexed_graph(edges, index)
        .triplets()
        .select("src_node", "dst_node", "count")
    )
    assert_same_rows(decoded, [(*edge, "5") for edge in MULTIGRAPH])


def test_encoding_drops_dangling_edges_and_dictionary_drops_isolated_vertices(spark):
    encoded = lc.encode_edges(
        create_df(spark, SIMPLE_GRAPH), lc.vertex_index(ids(spark, "abcdeg"))
    )
    assert encoded.count() == 7
    assert_same_rows(lc.vertex_dictionary(encoded), zip("abcde", range(5)))
