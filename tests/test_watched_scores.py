"""Watched scores stay consistent with the event stream without moving the stored graph's data."""

import random
from datetime import datetime, timedelta

import pytest
from linkcast.streaming.watched_scores import WatchedScores
from tests.support.graphs import ReferenceGraph
from tests.support.tables import create_df, ids

START_TIME = datetime(2025, 3, 1)


def make_event(event_id, src, dst, kind, hour=0):
    return (
        event_id,
        src,
        dst,
        None,
        kind,
        START_TIME + timedelta(hours=hour),
        START_TIME,
    )


def compute_expected_scores(edges, events, watched_vertices):
    edge_states = dict.fromkeys(edges, True)
    for _, src, dst, _, kind, _, _ in sorted(
        events, key=lambda event: (event[5], event[0])
    ):
        edge_states[src, dst] = kind == "add"
    reference = ReferenceGraph(
        [edge for edge, is_active in edge_states.items() if is_active]
    )
    pairs = [
        (vertex, candidate)
        for vertex in watched_vertices
        for candidate in reference.candidates(vertex)
    ]
    return [(*pair, reference.scores(*pair)["cn"]) for pair in pairs]


def test_resume_fails_when_scores_exist_without_links(spark, tmp_path):
    (tmp_path / "scores" / "batch=0").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="new folder"):
        WatchedScores(create_df(spark, [("a", "b")]), ids(spark, ["a"]), str(tmp_path))
