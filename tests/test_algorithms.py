"""Test iterative graph algorithms on edge-case topologies."""

import numpy as np
import pytest

import linkcast as lc
from linkcast.algorithms import walks
from linkcast.algorithms.components import connected_components
from linkcast.algorithms.simrank import simrank
from linkcast.plans import paths
from linkcast.plans.small_networks import SIMRANK_LINKS_SQL
from linkcast.sources.tables import read_table
from tests.support.graphs import SIMPLE_GRAPH, generate_hub_graph
from tests.support.tables import (
    assert_same_rows,
    create_df,
    ids,
    collect_rows,
    run_sql,
    write_table,
)


def test_pagerank_matches_exact_solution_within_tolerance(spark, tmp_path):
    closed_cycle = [(f"ring{n}", f"ring{(n + 1) % 5}") for n in range(5)]
    edges = [
        *generate_hub_graph(7),
        *closed_cycle,
        ("hub", "ring0"),
        ("p", "q"),
        ("q", "p"),
        ("o", "p"),
    ]
    write_table(tmp_path / "graph_edges.parquet", edges, "src string, dst string")

    valid_edges = {edge for edge in edges if None not in edge}
    vertices = sorted({vertex for edge in valid_edges for vertex in edge})
    transition = np.array(
        [[(src, dst) in valid_edges for dst in vertices] for src in vertices],
        dtype=float,
    )
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(vertices)) - 0.85 * transition.T, np.full(len(vertices), 0.15)
    )
    ranks_df = paths.pagerank(spark, str(tmp_path))
    assert_same_rows(ranks_df, zip(vertices, expected.tolist()), tolerance=1e-3)


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(300).selectExpr("id AS src", "id + 1 AS dst")
    assert_same_rows(connected_components(chain_df), [(n, 0, 301) for n in range(301)])


def test_isolated_vertices_form_singleton_components(spark):
    components_df = connected_components(
        create_df(spark, []), ids(spark, ["a", "b", "b", None])
    )
    assert_same_rows(components_df, [("a", "a", 1), ("b", "b", 1)])


@pytest.mark.parametrize("walk", [walks.hop_distances, walks.katz_scores])
def test_walk_results_are_independent_of_source_batch_size(spark, monkeypatch, walk):
    graph = lc.Neighborhoods(create_df(spark, SIMPLE_GRAPH))
    sources_df = ids(spark, "abdef")
    expected = collect_rows(walk(graph, sources_df))
    monkeypatch.setattr(walks, "TEAM_SIZE", 2)
    assert expected
    assert_same_rows(walk(graph, sources_df), expected)


def test_simrank_join_and_matrix_strategies_match_sql_reference(spark, awkward_dir):
    edges_df = read_table(spark, awkward_dir, "network_edges")
    result_df = simrank(edges_df, "network_id", max_matrix_vertices=10)
    assert_same_rows(result_df, run_sql(awkward_dir, SIMRANK_LINKS_SQL)[1])
