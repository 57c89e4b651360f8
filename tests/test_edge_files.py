"""Tests for the CSV edge list reader, the jobs that use it, and the CLI."""

import gzip

import pyarrow.parquet as pq
import pytest

import linkcast as lc
from linkcast import cli
from linkcast.plans import edge_files
from linkcast.sources.folders import publish
from tests.support.graphs import SIMPLE_GRAPH
from tests.support.tables import assert_same_rows, collect_rows, write_table

# Synthetic test data, including deliberately ragged rows and blank lines.
FILE_CONTENTS = {
    "plain.csv": (
        'src,dst,count\n007, b ,n/a\n\n   \n"x, \\"y\\"",007,""\nlonely\n,,\n#1,NULL,2,more\n'
    ),
    "no count+1%.csv": '"src","dst"\r\n007,é\r\nsrc,dst,5\r\n',
    "noted.csv": "src,dst,count,note\n007,007,1,a note\n007,007,1,a note\n",
    "header only.csv": "src,dst,count\n",
}
EDGES = [
    ("007", " b ", "n/a"),
    ('x, "y"', "007", None),
    ("#1", "NULL", "2"),
    ("007", "é", None),
    ("src", "dst", "5"),
    *[("007", "007", "1")] * 2,
]
REJECTED_ROWS = [("lonely", None, None), (None, None, None)]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in FILE_CONTENTS.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    return tmp_path / "in"


@pytest.fixture
def named_folder(tmp_path):
    input_dir = tmp_path / "named"
    input_dir.mkdir()
    (input_dir / "kinds.csv").write_text(
        'src,dst,relationship,count\na,b,friend,7\nb,c,""\n'
    )
    (input_dir / "turned.csv").write_text("dst,src\na,c,dropped\nx\n")
    (input_dir / "wide.csv").write_text(
        'COUNT," a.b, c",Dst,relationship,"SRC"\n1, n ,c,family,c\n'
    )
    return input_dir


@pytest.fixture
def simple_file(tmp_path):
    path = tmp_path / "simple.csv.gz"
    path.write_bytes(
        gzip.compress(
            "\n".join(map(",".join, [("src", "dst"), *SIMPLE_GRAPH])).encode()
        )
    )
    return str(path)


def test_reads_values_verbatim(spark, folder):
    assert_same_rows(lc.read_edge_csv(spark, str(folder)), EDGES + REJECTED_ROWS)


@pytest.mark.parametrize("header", ["from,to,count", "dst,src", "src", "1,2,3"])
def test_invalid_header_error_includes_file_name(spark, folder, header):
    (folder / "wrong.csv").write_text(f"{header}\nsrc,dst\n")
    with pytest.raises(ValueError, match="by_name=True.*wrong.csv"):
        lc.read_edge_csv(spark, str(folder))


def test_rejects_tab_only_lines(spark, tmp_path):
    (tmp_path / "tabs.csv").write_text("src,dst\na,b\n\t\n \t \n  \n\n\t,b\n")
    report = edge_files.load_edge_files(
        spark, str(tmp_path / "tabs.csv"), str(tmp_path / "out")
    )
    assert_same_rows(report, [("tabs.csv", 4, 2, 2, 3)])
    assert sorted(pq.read_table(tmp_path / "out/rejected")["src"].to_pylist()) == [
        "\t",
        " \t ",
    ]


def test_header_validation_reads_only_start_of_large_file(spark, tmp_path):
    # The gzip file is deliberately truncated, so a full scan fails.
    text = "src,dst\n" + f"a,{'b' * 30}\n" * 400_000
    (tmp_path / "cut.csv.gz").write_bytes(
        gzip.compress(text.encode(), compresslevel=0)[:-1000]
    )
    edges = lc.read_edge_csv(spark, str(tmp_path))
    with pytest.raises(Exception, match="cut.csv.gz"):
        edges.filter("src = 'z'").first()


def test_matches_columns_by_name(spark, named_folder, tmp_path):
    edges = lc.read_edge_csv(spark, str(named_folder), by_name=True)
    assert edges.columns == ["src", "dst", "count", " a.b, c", "relationship"]
    expected = [
        ("a", "b", "7", None, "friend"),
        ("b", "c", None, None, None),
        ("c", "a", None, None, None),
        (None, "x", None, None, None),
        ("c", "c", "1", " n ", "family"),
    ]
    assert_same_rows(edges, expected)

    cli.main(
        [
            "index",
            "--by-name",
            "--edges",
            str(named_folder),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert pq.read_table(tmp_path / "out/edges").column_names == edges.columns


def test_load_is_resumable_and_idempotent(spark, folder, tmp_path, monkeypatch):
    def interrupt_on_vertices(df, path):
        if path.endswith("vertices"):
            raise KeyboardInterrupt
        publish(df, path)

    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("linkcast.sources.folders.publish", interrupt_on_vertices)
        edge_files.load_edge_files(spark, str(folder), str(output))
    edge_files.load_edge_files(spark, str(folder), str(output))
    paths_before_rerun = set(output.rglob("*"))
    report = edge_files.load_edge_files(spark, str(folder), str(output))

    assert set(output.rglob("*")) == paths_before_rerun
    counts = [(5, 3, 2, 5), (2, 2, 0, 4), (2, 2, 0, 1), (0, 0, 0, 0)]
    assert_same_rows(report, [(name, *row) for name, row in zip(FILE_CONTENTS, counts)])
    graph = lc.PropertyGraph.load(spark, str(output))
    assert_same_rows(graph.edges, EDGES)
    assert_same_rows(
        graph.vertices, {(vertex,) for edge in EDGES for vertex in edge[:2]}
    )
    rejected = spark.read.parquet(str(output / "rejected"))
    assert_same_rows(rejected, [(*record, "plain.csv") for record in REJECTED_ROWS])


def test_indexing_assigns_consistent_ids_and_rejects_changed_input(
    spark, folder, tmp_path
):
    graph = edge_files.index_edge_files(spark, str(folder), str(tmp_path / "out"))
    names = dict(collect_rows(graph.vertices))
    assert names == dict(
        enumerate(sorted({vertex for edge in EDGES for vertex in edge[:2]}))
    )
    assert_same_rows(
        [
            (names[src], names[dst], count)
            for src, dst, count in collect_rows(graph.edges)
        ],
        EDGES,
    )

    (folder / "new.csv").write_text("src,dst\n0,1\n")
    with pytest.raises(FileExistsError, match="other input"):
        edge_files.index_edge_files(spark, str(folder), str(tmp_path / "out"))


@pytest.mark.parametrize("choice, order", [([], "edf"), (["--by", "CN"], "def")])
def test_predict_writes_links_in_rank_order(
    spark, simple_file, tmp_path, choice, order
):
    output = str(tmp_path / "out")
    command = [
        "predict",
        "--edges",
        simple_file,
        "--focus",
        "a",
        "--output",
        output,
        *choice,
    ]
    cli.main(command)
    output_rows = pq.read_table(output).to_pylist()
    assert "".join(row["dst"] for row in output_rows) == order
    assert list(output_rows[-1].values()) == ["a", "f", 0, 0.0, 0.0, 0.0]
    with pytest.raises(SystemExit):
        cli.main(command)


def test_predict_with_unknown_focus_or_score(spark, simple_file, tmp_path):
    output = str(tmp_path / "out")
    with pytest.raises(ValueError, match="unknown score"):
        edge_files.predict_from_edge_files(spark, simple_file, "a", output, by="best")
    assert edge_files.predict_from_edge_files(spark, simple_file, "z", output).isEmpty()


def test_cli_stores_graph_and_scores_pairs(spark, simple_file, tmp_path):
    graph, pairs, output = (
        str(tmp_path / name) for name in ("graph", "pairs.parquet", "out")
    )
    write_table(
        tmp_path / "pairs.parquet", [("a", "d"), ("a", "f")], "src string, dst string"
    )
    cli.main(["store", "--edges", simple_file, "--output", graph, "--buckets", "2"])
    cli.main(
        [
            "score",
            "--graph",
            graph,
            "--pairs",
            pairs,
            "--output",
            output,
            "--by",
            "cn",
            "ra",
        ]
    )
    assert_same_rows(
        spark.read.parquet(output), [("a", "d", 2, 1 / 7), ("a", "f", 0, None)]
    )


def test_cli_updates_stored_graph(spark, simple_file, tmp_path):
    old_dir, events_dir, new_dir = (
        str(tmp_path / name) for name in ("old", "feed", "new")
    )
    changes = [(1, *SIMPLE_GRAPH[0], "remove"), (2, "a", "z", "add")]
    events = spark.createDataFrame(
        changes, "event_id long, src string, dst string, kind string"
    )
    extra_columns = (
        "'friend' AS relationship",
        "TIMESTAMP_NTZ '2025-03-01' AS event_time",
    )
    events.selectExpr("*", *extra_columns).write.parquet(events_dir)
    cli.main(["store", "--edges", simple_file, "--output", old_dir, "--buckets", "2"])
    cli.main(
        ["update", "--graph", old_dir, "--events", events_dir, "--output", new_dir]
    )
    paths_before_rerun = set(tmp_path.rglob("*"))
    cli.main(
        ["update", "--graph", old_dir, "--events", events_dir, "--output", new_dir]
    )
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    expected_links = {tuple(sorted(edge)) for edge in [*SIMPLE_GRAPH[1:], ("a", "z")]}
    assert_same_rows(
        lc.StoredGraph(spark, new_dir).links.select("src", "dst"), expected_links
    )
    with pytest.raises(SystemExit):
        cli.main(
            ["update", "--graph", old_dir, "--events", events_dir, "--output", old_dir]
        )


def test_cli_lists_and_runs_jobs_by_name(spark, awkward_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "graph_audit" in capsys.readouterr().out
    cli.main(
        ["run", "degrees", "--data", awkward_dir, "--output", str(tmp_path / "out")]
    )
    assert pq.read_table(tmp_path / "out").column_names == [
        "id",
        "degree",
        "neighbor_count",
    ]
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "degrees",
                "--data",
                awkward_dir,
                "--state",
                str(tmp_path / "state"),
            ]
        )
