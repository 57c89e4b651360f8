"""Tests for trained models, evaluated on held-out data."""

import random
from statistics import mean

import numpy as np
import pytest

import linkcast as lc
from linkcast.learning import link_classifier
from tests.support.graphs import SIMPLE_GRAPH, ReferenceGraph
from tests.support.tables import create_df, read_rows, write_table

REVIEWED_PAIR_SCHEMA = "pair_id bigint, src string, dst string, label int, fold int"


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def load_reference_graph(data_dir):
    return ReferenceGraph(read_rows(data_dir, "graph_edges", "src", "dst"))


def load_additions(data_dir):
    columns = ("event_id", "src", "dst", "relationship", "logged_at", "kind")
    events = set(read_rows(data_dir, "link_events", *columns))
    return [
        event[:5] for event in events if event[5] == "add" and None not in event[1:3]
    ]


def compute_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def test_fit_returns_no_weights_for_single_class_labels(spark):
    pairs = create_df(
        spark, [(1, "a", "d", 1, 0), (2, "a", "e", None, 0)], REVIEWED_PAIR_SCHEMA
    )
    weights = link_classifier.fit_measure_weights(
        lc.Neighborhoods(create_df(spark, SIMPLE_GRAPH)), pairs
    )
    assert weights.columns == ["feature", "weight"]
    assert weights.isEmpty()
