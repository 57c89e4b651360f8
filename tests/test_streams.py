"""Streaming jobs match the batch result regardless of micro-batch boundaries, input order and crashes."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pytest
from pyspark.errors import StreamingQueryException

from linkcast.functions.events import HOUR_MICROS, WEEK_MICROS
from linkcast.plans import streams
from linkcast.plans.catalog import sql_definition
from linkcast.sources.folders import publish
from linkcast.sources.tables import STREAM_SCHEMAS
from linkcast.streaming.reciprocation import ReciprocatedLinks
from tests.support.tables import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    read_rows,
    write_table,
)

STREAMED_TABLES = {
    streams.stream_ingest_link_events: ["link_events"],
    streams.stream_link_state: ["link_events"],
    streams.stream_degrees: ["graph_edges"],
    streams.stream_common_neighbors: ["link_events"],
    streams.stream_pair_scores: ["link_events"],
    streams.stream_prediction_hits: ["link_events"],
    streams.stream_reciprocated_links: ["link_events"],
    streams.stream_request_outcomes: ["link_requests", "link_events"],
    streams.stream_link_bursts: ["link_events"],
    streams.stream_link_expiry: ["link_events"],
}


class CrashInjector:
    """Fails a job right after its next write, before Spark commits the micro-batch."""

    def __init__(self):
        self.armed = set()

    def publish(self, df, path, partition_by=()):
        publish(df, path, partition_by)
        for folder in list(self.armed):
            if path.startswith(folder):
                self.armed.remove(folder)
                raise OSError("simulated crash")


def run_in_three_deliveries(spark, job, source, folder, crashes):
    data_dir = folder / "data"
    state_dir = str(folder / "state")
    streamed_files = [f"{table_name}.parquet" for table_name in STREAMED_TABLES[job]]
    shutil.copytree(source, data_dir, ignore=shutil.ignore_patterns(*streamed_files))

    def write_input_part(part_index):
        for table_name in STREAMED_TABLES[job]:
            rows = read_rows(source, table_name)
            random.Random(0).shuffle(rows)
            path = data_dir / f"{table_name}.parquet" / f"part-{part_index}.parquet"
            write_table(path, rows[part_index::3], STREAM_SCHEMAS[table_name])

    write_input_part(0)
    job(spark, str(data_dir), state_dir)
    write_input_part(1)
    crashes.armed.add(state_dir)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job(spark, str(data_dir), state_dir)
    write_input_part(2)
    return collect_rows(job(spark, str(data_dir), state_dir))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, folder):
    crashes = CrashInjector()
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMED_TABLES)
    ) as pool:
        patch.setattr("linkcast.stores.batch_table.publish", crashes.publish)
        # Run one stream first: PySpark initializes its callbacks on first use, which is not thread-safe.
        streams.stream_link_state(spark, awkward_dir)
        return {
            job: pool.submit(
                run_in_three_deliveries,
                spark,
                job,
                awkward_dir,
                folder / job.__name__,
                crashes,
            )
            for job in STREAMED_TABLES
        }


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_result_after_crash_recovery(runs, awkward_dir, job):
    assert_same_rows(runs[job].result(), run_sql(awkward_dir, sql_definition(job))[1])


def test_ingest_partitions_accepted_events_by_day_and_quarantines_the_rest(
    spark, runs, folder
):
    ingested_rows = runs[streams.stream_ingest_link_events].result()
    state_dir = folder / "stream_ingest_link_events" / "state"
    accepted_df = spark.read.parquet(str(state_dir / "accepted")).select(
        "event_id", "event_day"
    )
    quarantined_df = spark.read.parquet(str(state_dir / "quarantine")).select(
        "event_id", "status"
    )
    assert_same_rows(
        accepted_df, [(e[0], e[3].date()) for e in ingested_rows if e[4] == "accepted"]
    )
    assert_same_rows(
        quarantined_df, [(e[0], e[4]) for e in ingested_rows if e[4] != "accepted"]
    )


def test_reciprocation_join_distributes_hot_edge_across_tasks(spark, tmp_path):
    timestamps = [
        *(n // 3 * HOUR_MICROS for n in range(120)),
        -WEEK_MICROS,
        -WEEK_MICROS - 1,
    ]
    additions = [(n, *("ab" if n % 2 else "ba"), ts) for n, ts in enumerate(timestamps)]
    job = ReciprocatedLinks(spark, str(tmp_path))
    for batch_id, rows in enumerate([additions[:100], [], additions[100:]]):
        job.store(
            create_df(
                spark, rows, "event_id bigint, src string, dst string, at bigint"
            ),
            batch_id,
        )
    sorted_additions = sorted(additions, key=lambda row: (row[3], row[0]))
    expected = [
        (first[0], second[0], *first[1:3], second[3] - first[3])
        for first, second in combinations(sorted_additions, 2)
        if first[1] == second[2] and second[3] - first[3] <= WEEK_MICROS
    ]
    assert_same_rows(job.result(), expected)
    first_batch_df = spark.read.parquet(str(tmp_path / "reciprocated" / "batch=0"))
    assert first_batch_df.select("_metadata.file_name").distinct().count() == 3
