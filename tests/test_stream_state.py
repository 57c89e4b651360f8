"""Watermarks bound streaming state, timers persist across restarts, and late data is still processed."""

import json
from datetime import datetime, timedelta

import pytest

from linkcast.sources.tables import STREAM_SCHEMAS, stream_table
from linkcast.streaming.bursts import LinkBursts
from linkcast.streaming.expiry import LinkExpiry
from tests.support.tables import assert_same_rows, write_table

START_TIME = datetime(2025, 3, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset):
    return START_TIME + timedelta(days=offset)


def make_event(event_id, edge, event_time, kind="add"):
    return event_id, *edge, None, kind, event_time, event_time


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends an event file and runs a new job instance on all available data."""

    def append_and_run(job_class, *events):
        events_dir = tmp_path / "link_events.parquet"
        file_name = f"part-{len(list(events_dir.glob('*')))}.parquet"
        write_table(events_dir / file_name, events, STREAM_SCHEMAS["link_events"])
        job = job_class(spark, str(tmp_path / "state"))
        writer = job.writer(stream_table(spark, str(tmp_path), "link_events"))
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return job, [
            json.loads(progress.json)["stateOperators"][0]
            for progress in query.recentProgress
        ]

    return append_and_run


def test_timers_expire_stored_periods_across_restarts(spark, deliver, tmp_path):
    def read_timer_src_ids():
        state_df = spark.read.format("statestore").load(
            str(tmp_path / "state" / "checkpoint")
        )
        return sorted(
            src
            for src, in state_df.selectExpr("explode(value.groupState.src)").collect()
        )

    def read_periods(job):
        return job.periods.read().select("opened_by", "valid_to", "status", "additions")

    initial_events = (
        make_event(1, "ab", day(0)),
        make_event(2, "cd", day(1)),
        make_event(3, "ef", day(1)),
    )
    job, _ = deliver(LinkExpiry, *initial_events, make_event(4, "ef", day(2), "remove"))
    removed_period = (3, day(2), "removed", 1)
    assert_same_rows(
        read_periods(job), [(1, None, "open", 1), (2, None, "open", 1), removed_period]
    )
    assert read_timer_src_ids() == ["a", "c", "e"]

    job, _ = deliver(
        LinkExpiry, make_event(5, "cd", day(10)), make_event(6, "xy", day(20), "remove")
    )
    assert_same_rows(
        read_periods(job),
        [(1, day(14), "expired", 1), (2, None, "open", 2), removed_period],
    )
    assert read_timer_src_ids() == ["c"]

    job, state_metrics = deliver(
        LinkExpiry, make_event(7, "ab", day(13)), make_event(8, "xy", day(99), "remove")
    )
    closed_periods = [(2, day(24), "expired", 2), removed_period]
    assert_same_rows(read_periods(job), [(1, day(27), "expired", 2), *closed_periods])
    assert state_metrics[-1]["numRowsTotal"] == 0

    job, _ = deliver(LinkExpiry, make_event(9, "ab", day(5), "remove"), *initial_events)
    assert_same_rows(
        read_periods(job),
        [(1, day(5), "removed", 1), (7, day(27), "expired", 1), *closed_periods],
    )


def test_expiry_has_microsecond_precision(deliver):
    events = [
        *(
            make_event(1, "ab", day(0)),
            make_event(2, "ab", day(14)),
            make_event(3, "ab", day(14), "remove"),
        ),
        *(
            make_event(4, "cd", day(0)),
            make_event(5, "ef", day(0) + ONE_MICROSECOND),
            make_event(6, "gg", day(-300_000)),
        ),
    ]
    job, _ = deliver(LinkExpiry, *events)
    assert_same_rows(
        job.result().select("opened_by", "valid_to", "status"),
        [
            *(
                (1, day(14), "expired"),
                (2, day(14), "removed"),
                (4, day(14), "expired"),
            ),
            *((5, None, "open"), (6, day(-299_986), "expired")),
        ],
    )


def test_late_additions_create_extend_and_merge_bursts(spark, deliver, tmp_path):
    times = {
        "b": day(7),
        "c": day(8),
        "d": day(9) + ONE_MICROSECOND,
        "e": day(9.5),
        "f": day(50),
    }
    initial_events = [
        make_event(i, f"a{dst}", event_time)
        for i, (dst, event_time) in enumerate(times.items())
    ]
    job, _ = deliver(
        LinkBursts,
        *initial_events,
        make_event(8, "xy", day(0)),
        make_event(9, "xy", day(1)),
    )
    assert_same_rows(
        job.result(), [("a", day(7), day(8), 2, 2), ("a", times["d"], day(9.5), 2, 2)]
    )

    late_events = (
        make_event(10, "ab", day(9)),
        make_event(11, "ag", day(6)),
        make_event(12, "xz", day(0)),
    )
    job, _ = deliver(LinkBursts, *late_events, *initial_events)
    assert_same_rows(
        job.result(), [("a", day(6), day(9.5), 6, 5), ("x", day(0), day(1), 3, 2)]
    )
    latest_batch_df = spark.read.parquet(
        str(max((tmp_path / "state" / "runs").glob("batch=*")))
    )
    assert_same_rows(latest_batch_df.groupBy("sign").count(), [(-1, 3), (1, 2)])
