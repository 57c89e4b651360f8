"""Tests for GatheredNeighborhoods and the table functions that score pairs on its adjacency lists."""

from itertools import product

import pytest

import linkcast as lc
from linkcast.operators import neighborhoods
from linkcast.plans.pair_scores import score_with_table_function
from tests.support.graphs import ReferenceGraph, generate_hub_graph
from tests.support.tables import assert_same_rows, create_df, collect_rows

EDGES = [
    *generate_hub_graph(5),
    *[("often", "1")] * 50,
    ("1", "often"),
    ("1", "1"),
    ("2", None),
]
REFERENCE_GRAPH = ReferenceGraph(EDGES)


@pytest.mark.parametrize("edges", [EDGES, []], ids=["hubs", "empty"])
def test_gathered_tables_match_neighborhoods_tables(spark, edges):
    baseline = lc.Neighborhoods(create_df(spark, edges))
    gathered = neighborhoods.GatheredNeighborhoods(create_df(spark, edges))
    for name in ("links", "adjacency", "vertices"):
        assert getattr(gathered, name).dtypes == getattr(baseline, name).dtypes
        assert_same_rows(getattr(gathered, name), collect_rows(getattr(baseline, name)))
    neighbors_df = gathered.described_neighbors()
    assert_same_rows(
        neighbors_df.drop("mark"),
        collect_rows(baseline.described_neighbors().drop("mark")),
    )
    marks = {(row.nbr, row.mark) for row in neighbors_df.collect()}
    assert len(marks) == len({mark for _, mark in marks}) == baseline.vertices.count()


def test_scores_match_reference_for_hub_low_degree_and_unknown_vertices(spark):
    graph = neighborhoods.GatheredNeighborhoods(create_df(spark, EDGES))
    lc.register_table_functions(graph, prefix="gathered_")
    sorted_ids = sorted(
        REFERENCE_GRAPH.degree, key=lambda v: (len(REFERENCE_GRAPH.of(v)), v)
    )
    endpoints = [
        *sorted_ids[:: len(sorted_ids) // 8],
        *sorted_ids[-3:],
        "1",
        "often",
        "unknown",
        None,
    ]
    pairs = list(product(endpoints, endpoints))
    query = "SELECT * FROM {pairs}, LATERAL gathered_link_scores(src, dst)"
    scored = spark.sql(query, pairs=create_df(spark, pairs))
    assert_same_rows(
        scored, [(*pair, *REFERENCE_GRAPH.scores(*pair).values()) for pair in pairs]
    )
