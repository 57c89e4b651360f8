"""Batch jobs with a state folder keep finished work after a stop, and then have nothing to add."""

from pathlib import Path

import pytest

from linkcast.plans import evaluation, graph_tables, maintenance, pair_scores
from linkcast.sources import folders
from linkcast.stores import bucketed_table
from tests.support.tables import assert_same_rows, collect_rows, map_concurrently

# Each job, and the table before whose appearance it is stopped.
FAILURE_POINTS = {
    maintenance.score_candidate_batches: "batch=1",
    maintenance.merge_link_events: "batch=2",
    maintenance.refresh_pair_scores: "batch=1",
    graph_tables.build_graph: "edges",
    graph_tables.indexed_graph: "edges",
    graph_tables.merge_vertex_aliases: "edges",
    pair_scores.score_on_stored_graph: "adjacency",
    evaluation.holdout_link_split: "labeled_pairs.parquet",
}


def list_committed_files(folder: Path) -> set[Path]:
    return {file for file in folder.rglob("*.parquet") if "_draft-" not in str(file)}


def test_stopped_jobs_resume_with_default_settings(
    spark, awkward_dir, tmp_path, monkeypatch
):
    stops = {
        f"{tmp_path}/{job.__name__}/{table}" for job, table in FAILURE_POINTS.items()
    }
    rename = folders.rename

    def stop_once(session, draft, path):
        if path in stops:
            stops.remove(path)
            raise OSError("simulated stop")
        rename(session, draft, path)

    def check(job):
        state = tmp_path / job.__name__
        unbroken = collect_rows(job(spark, awkward_dir))
        with pytest.raises(OSError, match="simulated stop"):
            job(spark, awkward_dir, str(state))
        kept = list_committed_files(state)
        assert kept and unbroken
        assert_same_rows(job(spark, awkward_dir, str(state)), unbroken)
        assert kept < list_committed_files(state)

        everything = set(state.rglob("*"))
        assert_same_rows(job(spark, awkward_dir, str(state)), unbroken)
        assert set(state.rglob("*")) == everything

    monkeypatch.setattr(folders, "rename", stop_once)
    monkeypatch.setattr(bucketed_table, "rename", stop_once)
    map_concurrently(check, FAILURE_POINTS)


def test_a_stored_graph_is_not_finished_from_other_input(
    spark, awkward_dir, data_root, tmp_path
):
    graph_tables.build_graph(spark, awkward_dir, str(tmp_path))
    with pytest.raises(FileExistsError, match="other input"):
        graph_tables.build_graph(spark, str(data_root / "sf0.001"), str(tmp_path))
