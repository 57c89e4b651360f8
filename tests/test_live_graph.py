"""Tests that a stored graph converges regardless of batching, late events, replays or failures."""

import random
from collections import Counter
from datetime import datetime

import pytest

import linkcast as lc
from linkcast import cli
from linkcast.functions.measures import POOLED_SCORES, PUBLISHED_SCORES
from linkcast.sources.tables import STREAM_SCHEMAS
from linkcast.stores import bucketed_table
from tests.support.graphs import ReferenceGraph, generate_hub_graph
from tests.support.tables import assert_same_rows, create_df, ids

EDGES = generate_hub_graph(4)
SAMPLE_VERTICES = ["hub", "1", "2", "3", "loop", "isle1", "fresh", "unknown", None]
PAIRS = [(src, dst) for src in SAMPLE_VERTICES for dst in SAMPLE_VERTICES] + EDGES[::8]


def generate_random_feed(num_events=400):
    """Return shuffled ``event_id, src, dst, kind, day`` rows with frequent updates and tied times."""
    rng = random.Random(0)
    edges = [
        *EDGES[::9],
        *(("fresh", str(n)) for n in range(30)),
        ("2", "2"),
        (None, "1"),
    ]
    edges += [edge[::-1] for edge in edges[::3]]
    kinds = ["add", "add", "remove", "remove", "mute"]
    days = [1, 2, 3, 4, None]
    feed = [
        (event_id, *rng.choice(edges), rng.choice(kinds), rng.choice(days))
        for event_id in range(num_events)
    ]
    return rng.sample(feed, num_events) + feed[::10]


FEED = generate_random_feed()


def events(spark, feed):
    rows = [
        (
            event_id,
            src,
            dst,
            None,
            kind,
            day and datetime(2025, 3, day),
            datetime(2025, 4, 1),
        )
        for event_id, src, dst, kind, day in feed
    ]
    return create_df(spark, rows, STREAM_SCHEMAS["link_events"])


def get_edges_after_feed(feed):
    dated_events = [
        (day, event_id, (src, dst), kind)
        for event_id, src, dst, kind, day in feed
        if day
    ]
    latest_kind = {
        edge: kind for _, _, edge, kind in sorted(dated_events) if kind != "mute"
    }
    edges = [edge for edge in EDGES if edge not in latest_kind]
    edges += [edge for edge, kind in latest_kind.items() if kind == "add"]
    return [edge for edge in edges if None not in edge]


def assert_links(graph, edges):
    counts = Counter(edges)
    pairs = {tuple(sorted(edge)) for edge in counts}
    assert_same_rows(
        graph.links, [(*pair, counts[pair], counts[pair[::-1]]) for pair in pairs]
    )


def assert_scores(graph, edges):
    assert_links(graph, edges)
    reference = ReferenceGraph(edges)
    scored = lc.score_pairs(
        graph, create_df(graph.spark, PAIRS), [*POOLED_SCORES, *PUBLISHED_SCORES]
    )
    assert_same_rows(
        scored, [(*pair, *reference.scores(*pair).values()) for pair in PAIRS]
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("start"))


@pytest.fixture(scope="module")
def start(spark, folder):
    return lc.StoredGraph.save(
        lc.Neighborhoods(create_df(spark, EDGES)), folder, "edges", buckets=3
    )


def test_late_events_do_not_override_newer_events_across_versions(
    spark, start, tmp_path
):
    first = start.follow(events(spark, FEED[:150]), f"{tmp_path}/first", "first")
    extended = first.extend(
        create_df(spark, [("x", "y")]), f"{tmp_path}/extended", "extended"
    )
    second = extended.follow(
        events(spark, FEED[100:300]), f"{tmp_path}/second", "second"
    )
    assert_links(second, [*get_edges_after_feed(FEED[:300]), ("x", "y")])
    assert_scores(
        second.after(events(spark, FEED[300:])),
        [*get_edges_after_feed(FEED), ("x", "y")],
    )


def test_operators_support_point_in_time_snapshots(spark, start):
    graph = start.after(events(spark, FEED).filter("day(event_time) <= 2"))
    reference = ReferenceGraph(
        get_edges_after_feed([event for event in FEED if event[4] in (1, 2)])
    )
    recommended = lc.recommend_links(graph, ids(spark, ["fresh"]), ["cn"], "cn", 3)
    assert_same_rows(recommended, reference.best("fresh", "cn", 3))
    assert_links(start.after(events(spark, [])), get_edges_after_feed([]))


def test_compacts_large_backlog_and_recovers_from_failure(
    spark, start, tmp_path, monkeypatch
):
    def open_live_graph():
        return lc.LiveGraph(start, str(tmp_path), backlog_share=200 / start.link_count)

    def simulate_failure(*_):
        raise OSError("simulated stop")

    batches = [events(spark, rows) for rows in (FEED[:150], FEED[150:300], FEED[300:])]
    open_live_graph().store(batches[0], 0)
    first_snapshot = open_live_graph().graph()
    assert not (tmp_path / "versions").exists()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated stop"):
        patch.setattr(bucketed_table, "rename", simulate_failure)
        open_live_graph().store(batches[1], 1)
    assert_links(open_live_graph().graph(), get_edges_after_feed(FEED[:300]))

    for batch_id in (1, 1, 2, 2):
        open_live_graph().store(batches[batch_id], batch_id)
    assert [version.name for version in (tmp_path / "versions").iterdir()] == ["2"]
    assert_scores(open_live_graph().graph(), get_edges_after_feed(FEED))
    assert_links(first_snapshot, get_edges_after_feed(FEED[:150]))


def test_compacts_small_batches_at_batch_limit(spark, start, tmp_path):
    live_graph = lc.LiveGraph(start, str(tmp_path), most_batches=2)
    assert live_graph.graph() is start
    for batch_id, feed in enumerate([FEED[:5], []]):
        live_graph.store(events(spark, feed), batch_id)
    assert_links(
        lc.StoredGraph(spark, f"{tmp_path}/versions/2"), get_edges_after_feed(FEED[:5])
    )
    assert_links(live_graph.graph(), get_edges_after_feed(FEED[:5]))


def test_cli_score_applies_unmerged_events(spark, start, folder, tmp_path):
    paths = {name: f"{tmp_path}/{name}" for name in ("events", "pairs", "output")}
    events(spark, FEED).write.parquet(paths["events"])
    create_df(spark, PAIRS).write.parquet(paths["pairs"])
    cli.main(
        [
            "score",
            f"--graph={folder}",
            "--by=cn",
            *(f"--{n}={p}" for n, p in paths.items()),
        ]
    )
    reference = ReferenceGraph(get_edges_after_feed(FEED))
    expected = [
        (src, dst, len(reference.of(src) & reference.of(dst))) for src, dst in PAIRS
    ]
    assert_same_rows(spark.read.parquet(paths["output"]), expected)
