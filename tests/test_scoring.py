"""Tests for scoring vertex pairs and recommending links for focus vertices."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import linkcast as lc
from linkcast.functions.measures import POOLED_SCORES, PUBLISHED_SCORES
from linkcast.operators.scoring import SharedNeighbors
from tests.support.graphs import (
    MULTIGRAPH,
    SIMPLE_GRAPH,
    ReferenceGraph,
    generate_hub_graph,
)
from tests.support.tables import assert_same_rows, create_df, ids, collect_rows

ALL_SCORES = [*POOLED_SCORES, *PUBLISHED_SCORES]

WORKED_EXAMPLES = {
    "simple graph": (
        SIMPLE_GRAPH,
        [
            ("a", "d", 2, 0.4, 0.142857, 1.183295, 0.666667, 0.583333, 1.631587),
            ("a", "e", 1, 0.2, 0.25, 1.660964, 0.25, 0.25, 0.721348),
            ("a", "f", 0, 0.0, None, None, 0.0, 0.0, 0.0),
            ("b", "e", 2, 0.333333, 0.142857, 1.183295, 0.5, 0.583333, 1.631587),
            ("c", "f", 1, 0.2, 0.333333, 2.095903, 0.25, 0.333333, 0.910239),
            ("d", "f", 1, 0.25, 0.333333, 2.095903, 0.333333, 0.333333, 0.910239),
        ],
    ),
    "multigraph with unknown ids": (
        MULTIGRAPH,
        [
            ("1", "10", 1, 0.5, 0.2, 1.430677, 1.0, 0.333333, 0.910239),
            ("1", "3", 1, 0.333333, 0.2, 1.430677, 0.5, 0.333333, 0.910239),
            ("10", "2", 0, 0.0, None, None, 0.0, 0.0, 0.0),
            ("2", "3", 1, 0.2, 0.333333, 2.095903, 0.25, 0.5, 1.442695),
            ("1", "8", 0, 0.0, None, None, 0.0, 0.0, 0.0),
            ("8", "9", 0, None, None, None, None, 0.0, 0.0),
        ],
    ),
    "logarithm of one": ([("x", "y")], [("x", "x", 1, 0.5, 1.0, None, 1.0, 1.0, 0.0)]),
    "null is nobody's neighbour": (
        [*SIMPLE_GRAPH, ("a", None), ("f", None)],
        [("a", "f", 0, 0.0, None, None, 0.0, 0.0, 0.0)],
    ),
    "no pairs": (SIMPLE_GRAPH, []),
}


@pytest.fixture(scope="module")
def simple(spark):
    return lc.Neighborhoods(create_df(spark, SIMPLE_GRAPH))


@pytest.mark.parametrize("example", WORKED_EXAMPLES)
def test_worked_examples(spark, example):
    edges, expected = WORKED_EXAMPLES[example]
    pairs = create_df(spark, [row[:2] for row in expected])
    scored = lc.score_pairs(
        lc.Neighborhoods(create_df(spark, edges)), pairs, ALL_SCORES
    )
    assert scored.columns == ["src", "dst", *ALL_SCORES]
    assert_same_rows(scored, expected, tolerance=1e-5)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    edges=st.lists(st.tuples(*[st.sampled_from([*"abcdefg", None])] * 2), min_size=8)
)
def test_pair_scores_and_recommendations_match_reference(spark, edges):
    graph = lc.Neighborhoods(create_df(spark, edges))
    reference = ReferenceGraph(edges)
    pairs = list(product([*"abcdefgh", None], repeat=2))
    expected = [(*pair, *reference.scores(*pair).values()) for pair in pairs]
    assert_same_rows(
        lc.score_pairs(graph, create_df(spark, pairs), ALL_SCORES), expected
    )

    recommended = lc.recommend_links(
        graph, ids(spark, "abcdefgh"), ALL_SCORES, by="cn", limit=10
    )
    unlinked_pairs = [
        (src, dst, *scores)
        for src, dst, *scores in expected
        if reference.of(src)
        and reference.of(dst)
        and dst not in {src, *reference.of(src)}
    ]
    assert_same_rows(recommended.drop("link_rank"), unlinked_pairs)


def test_score_pairs_preserves_duplicates_direction_and_columns(spark, simple):
    rows = [("a", "d", 1, 9), ("a", "d", 1, 9), ("d", "a", 2, 9)]
    pairs = create_df(spark, rows, "src string, dst string, cn int, jc int")
    scored = lc.score_pairs(simple, pairs, ["JC"])
    assert scored.columns == ["src", "dst", "cn", "JC"]
    assert_same_rows(scored, [(*row[:3], 0.4) for row in rows])


def test_small_pair_set_avoids_shuffling_graph(spark, capsys):
    edges = generate_hub_graph(4)
    pairs = [("hub", "5000"), ("3", "hub"), ("3", "3"), ("3", "unknown")]
    graph = lc.Neighborhoods(create_df(spark, edges))
    reference = ReferenceGraph(edges)
    shared_neighbors = SharedNeighbors(graph, create_df(spark, pairs), few=True).rows()
    expected = [
        (src, dst, nbr)
        for src, dst in pairs
        for nbr in reference.of(src) & reference.of(dst)
    ]
    assert_same_rows(shared_neighbors.select("src", "dst", "nbr"), expected)
    shared_neighbors.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_score_pairs_accepts_external_degrees(spark, simple):
    degrees = create_df(spark, [("b", 100)], "id string, degree int")
    pairs = create_df(spark, [("a", "d"), ("a", "e")])
    scored = lc.score_pairs(simple, pairs, ["cn", "ra", "adamic_adar_score"], degrees)
    assert_same_rows(scored, [("a", "d", 2, 0.01, 0.5), ("a", "e", 1, None, None)])


def test_score_pairs_accepts_custom_measure(spark, simple):
    custom_measure = lc.Measure("unshared", "src_k + dst_k - 2 * cn")
    scored = lc.score_pairs(simple, create_df(spark, [("a", "d")]), [custom_measure])
    assert_same_rows(scored, [("a", "d", 1)])


@pytest.mark.parametrize(
    "measure, order",
    [("cn", "def"), ("adamic_adar", "def"), ("Adamic_Adar_Score", "edf")],
)
def test_rank_pairs_sorts_descending_with_nulls_last(spark, simple, measure, order):
    ranked = lc.rank_pairs(
        simple, create_df(spark, [("a", dst) for dst in "fed"]), measure
    )
    assert "".join(row.dst for row in ranked.collect()) == order


def test_recommendations_are_drawn_from_given_vertices(spark, simple):
    focus_ids = ids(spark, "afz")
    vertices = ids(spark, "abdeg")
    recommended = lc.recommend_links(
        simple, focus_ids, ["cn"], by="ra", vertices=vertices
    )
    expected = [("a", "e", 1, 0.25, 1), ("a", "d", 2, 1 / 7, 2), ("a", "g", 0, None, 3)]
    assert_same_rows(recommended, expected)


def test_accepts_numeric_ids_and_rejects_mixed_id_types(spark):
    graph = lc.Neighborhoods(
        create_df(spark, [(2, 1), (10, 1)], "src bigint, dst bigint")
    )
    ranked = lc.rank_potential_links(
        graph, create_df(spark, [(10,)], "id bigint"), "cn"
    )
    assert collect_rows(ranked) == [(10, 2, 10, 1, 1)]
    with pytest.raises(TypeError, match="one type"):
        lc.score_pairs(graph, create_df(spark, [(2, 10)], "src int, dst int"), ["cn"])


def test_unknown_scores_are_rejected(spark, simple):
    with pytest.raises(ValueError, match="unknown score 'best'"):
        lc.score_pairs(simple, create_df(spark, []), ["best"])


def test_fill_null_scores_only_fills_specified_numeric_columns(spark):
    rows = [(None, None, None), ("a", float("nan"), 1.0)]
    scored = create_df(spark, rows, "src string, ra double, jc double")
    filled = lc.fill_null_scores(scored, "ra", "src")
    assert_same_rows(filled, [(None, 0.0, None), ("a", 0.0, 1.0)])
