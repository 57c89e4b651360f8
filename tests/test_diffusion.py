"""Tests that walks from focus vertices match matrix products, however the work is partitioned."""

import numpy as np
import pytest

import linkcast as lc
from linkcast.algorithms.walks import katz_scores, rooted_pagerank
from tests.support.graphs import ReferenceGraph
from tests.support.tables import assert_same_rows, create_df, ids


def compute_pagerank_by_matrix(edges, focus_ids):
    reference = ReferenceGraph(edges)
    vertices = sorted(reference.neighbors)
    transition = np.array(
        [[dst in reference.of(src) for dst in vertices] for src in vertices],
        dtype=float,
    )
    transition /= transition.sum(axis=1, keepdims=True)
    for focus in set(focus_ids) & set(vertices):
        scores = restart = np.array(
            [vertex == focus for vertex in vertices], dtype=float
        )
        for _ in range(10):
            scores = 0.85 * scores @ transition + 0.15 * restart
        for vertex, score in zip(vertices, scores.tolist()):
            if score > 0 and vertex not in {focus, *reference.of(focus)}:
                yield focus, vertex, score


def test_katz_scores_support_numeric_ids_and_empty_graph(spark):
    path_graph = lc.Neighborhoods(
        spark.range(4).selectExpr("id AS src", "id + 1 AS dst")
    )
    scores = katz_scores(path_graph, spark.range(1), damping=0.5, steps=3)
    assert_same_rows(scores, [(0, 2, 0.25), (0, 3, 0.125)])
    assert_same_rows(
        katz_scores(lc.Neighborhoods(create_df(spark, [])), ids(spark, "a"), steps=2),
        [],
    )
