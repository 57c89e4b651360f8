"""Tests that estimates stay within their error bounds of the brute-force result."""

import random
from collections import defaultdict
from statistics import mean

import pytest

import linkcast as lc
from linkcast.operators import estimates as operators
from linkcast.plans import estimates
from tests.support.graphs import ReferenceGraph
from tests.support.tables import create_df, collect_rows, read_rows


@pytest.fixture(scope="module", params=["generated", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def truth(folder):
    return ReferenceGraph(read_rows(folder, "graph_edges", "src", "dst"))


def assert_near_optimal(links, reference, limit):
    scores_by_vertex = defaultdict(dict)
    for vertex, candidate, score in collect_rows(links):
        scores_by_vertex[vertex][candidate] = score
        assert score == pytest.approx(
            reference.scores(vertex, candidate)["adamic_adar"]
        )
    for vertex in reference.neighbors:
        top_scores = [row[2] for row in reference.best(vertex, "adamic_adar", limit)]
        assert len(scores_by_vertex[vertex]) == len(top_scores)
        assert scores_by_vertex[vertex].keys() <= reference.candidates(vertex)
        assert sum(scores_by_vertex[vertex].values()) >= 0.9 * sum(top_scores)


def test_neighbor_counts(spark, folder, truth):
    actual = dict(collect_rows(estimates.approx_neighbor_counts(spark, folder)))
    expected = {vertex: len(neighbors) for vertex, neighbors in truth.neighbors.items()}
    assert actual == pytest.approx(expected, rel=0.05, abs=1)


def test_two_hop_reach(spark, folder, truth):
    actual = dict(collect_rows(estimates.approx_two_hop_reach(spark, folder)))
    expected = {
        v: len({v} | truth.of(v) | truth.candidates(v)) for v in truth.neighbors
    }
    assert actual == pytest.approx(expected, rel=0.1, abs=2)


def test_jaccard_is_exact_for_small_neighborhoods(spark, folder, truth):
    actual = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_pair_jaccard(spark, folder))
    }
    input_pairs = read_rows(folder, "candidate_pairs", "src", "dst")
    pairs = {pair for pair in input_pairs if None not in pair}
    assert actual == pytest.approx(
        {pair: truth.scores(*pair)["jaccard"] for pair in pairs}
    )


def test_estimates_are_accurate_when_neighborhoods_exceed_sketch_size(spark):
    three_hubs_expr = "stack(3, -1L, id, -2L, id, -3L, id + 10000) AS (src, dst)"
    edges = spark.range(20_000).selectExpr(three_hubs_expr)
    pairs = create_df(spark, [(-1, -2), (-1, -3)], "src bigint, dst bigint")
    jaccard = {
        dst: value
        for _, dst, value in collect_rows(operators.estimate_jaccard(edges, pairs))
    }
    assert jaccard == {-2: 1.0, -3: pytest.approx(1 / 3, abs=0.1)}
    counts = operators.estimate_neighbor_counts(edges).filter("id < 0")
    assert [count for _, count in collect_rows(counts)] == pytest.approx(
        [20_000] * 3, rel=0.05
    )


def test_score_cutoffs(spark, folder, truth):
    pairs = read_rows(folder, "candidate_pairs", "src", "dst")
    scored = [truth.scores(src, dst) for src, dst in pairs if src != dst]
    actual = collect_rows(estimates.approx_score_cutoffs(spark, folder))
    assert len({row[:2] for row in actual}) == len(actual) == 12
    for measure, percentile, count, cutoff in actual:
        scores = [pair[measure] for pair in scored if pair["cn"]]
        assert count == len(scores)
        assert pytest.approx(cutoff) in scores
        assert (
            100 * mean(score < cutoff - 1e-12 for score in scores) <= percentile + 0.2
        )
        assert (
            100 * mean(score <= cutoff + 1e-12 for score in scores) >= percentile - 0.2
        )


def test_top_links(spark, folder, truth):
    assert_near_optimal(estimates.approx_top_links(spark, folder), truth, limit=10)


@pytest.mark.parametrize("clubs_each", [1, 3])
def test_top_links_are_near_optimal_when_most_neighbors_are_hubs(spark, clubs_each):
    rng = random.Random(0)
    people = [f"v{n}" for n in range(600 // clubs_each)]
    edges = [
        (person, f"club{n}")
        for person in people
        for n in rng.sample(range(30), clubs_each)
    ]
    edges += [tuple(rng.sample(people, 2)) for _ in range(200)]
    links = operators.near_best_links(
        lc.Neighborhoods(create_df(spark, edges)), "adamic_adar", limit=2
    )
    assert_near_optimal(links, ReferenceGraph(edges), limit=2)
