"""Command-line interface. See ``python -m linkcast --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linkcast.functions.measures import MEASURES, POOLED_SCORES
from linkcast.operators.scoring import score_pairs
from linkcast.plans import catalog, edge_files
from linkcast.sources.folders import exists, publish
from linkcast.sources.tables import files_fingerprint
from linkcast.stores.stored_graph import StoredGraph


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(catalog.all_jobs().items()):
            print(f"{name:32}{catalog.job_summary(job)}")
        return
    logging.basicConfig()
    logging.getLogger("linkcast").setLevel(logging.INFO)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        options.run(spark, options).show()
    except FileExistsError as error:
        parser.error(f"nothing is ever overwritten: {error}")
    except (AnalysisException, ValueError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkcast", description="Link prediction on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    path_args = argparse.ArgumentParser(add_help=False)
    path_args.add_argument(
        "--edges", required=True, help="an edge list, or a folder of them"
    )
    path_args.add_argument("--output", required=True, help="the folder to write to")
    reader_args = argparse.ArgumentParser(add_help=False, parents=[path_args])
    reader_args.add_argument(
        "--by-name", action="store_true", help="match fields by header name"
    )

    predict = commands.add_parser(
        "predict", parents=[reader_args], help="score one vertex's new links"
    )
    predict.add_argument("--focus", required=True, help="the id of the vertex")
    predict.add_argument(
        "--by", type=str.lower, choices=MEASURES, default="adamic_adar_score"
    )
    predict.set_defaults(run=_predict)
    load = commands.add_parser(
        "load", parents=[reader_args], help="store vertex and edge tables"
    )
    load.set_defaults(run=_load)
    index = commands.add_parser(
        "index", parents=[reader_args], help="store a graph with numeric ids"
    )
    index.set_defaults(run=_index)
    graph = commands.add_parser(
        "graph", parents=[path_args], help="store a graph with all attributes"
    )
    graph.add_argument("--json", action="store_true", help="the files hold JSON lines")
    graph.set_defaults(run=_graph)
    store = commands.add_parser(
        "store", parents=[reader_args], help="lay a graph out for scoring"
    )
    store.add_argument(
        "--buckets", type=int, help="how many tasks will score pairs against it"
    )
    store.set_defaults(run=_store)
    update = commands.add_parser(
        "update", help="apply additions and removals to a stored graph"
    )
    update.add_argument(
        "--graph", required=True, help="the stored graph, which stays as it is"
    )
    update.add_argument(
        "--events", required=True, help="a Parquet table like link_events"
    )
    update.add_argument(
        "--output", required=True, help="the folder for the new version"
    )
    update.set_defaults(run=_update)
    score = commands.add_parser(
        "score", help="score pairs against a graph that 'store' laid out"
    )
    score.add_argument("--graph", required=True, help="the stored graph")
    score.add_argument(
        "--pairs", required=True, help="a Parquet table with src and dst"
    )
    score.add_argument(
        "--events", help="changes that count for this run without being stored"
    )
    score.add_argument("--output", required=True, help="the folder to write to")
    score.add_argument(
        "--by", type=str.lower, choices=MEASURES, nargs="+", default=POOLED_SCORES
    )
    score.set_defaults(run=_score)
    reconcile = commands.add_parser(
        "reconcile", parents=[reader_args], help="match files with a table"
    )
    reconcile.add_argument(
        "--table", required=True, help="the stored edge list, as Parquet"
    )
    reconcile.set_defaults(run=_reconcile)

    commands.add_parser("jobs", help="list the jobs that 'run' knows")
    run = commands.add_parser("run", help="run a job on a folder of Parquet tables")
    run.add_argument("job", choices=catalog.all_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="the folder of tables")
    run.add_argument("--output", help="a new folder to store the result in")
    run.add_argument(
        "--state", help="where the job keeps its tables, checkpoint or model"
    )
    run.add_argument(
        "--pairs-per-wave", type=int, help="how often batch scoring saves progress"
    )
    run.set_defaults(run=_run_job)
    return parser


def _predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    links = edge_files.predict_from_edge_files(
        spark, options.edges, options.focus, options.output, options.by, options.by_name
    )
    return links.orderBy(links[options.by].desc(), "src", "dst")


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    report = edge_files.load_edge_files(
        spark, options.edges, options.output, options.by_name
    )
    return report.orderBy("file_name")


def _index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    graph = edge_files.index_edge_files(
        spark, options.edges, options.output, options.by_name
    )
    return graph.vertices.orderBy("id")


def _graph(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    load_graph = (
        edge_files.load_json_graph if options.json else edge_files.load_property_graph
    )
    return load_graph(spark, options.edges, options.output).edges


def _store(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    graph = edge_files.bucket_edge_files(
        spark, options.edges, options.output, options.buckets, options.by_name
    )
    return graph.vertices.orderBy("neighbor_count", ascending=False)


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = (
        f"updated-{files_fingerprint(spark, f'{options.graph}/links', options.events)}"
    )
    events = spark.read.parquet(options.events)
    graph = StoredGraph(spark, options.graph).follow(events, options.output, source)
    return graph.vertices.orderBy("neighbor_count", ascending=False)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if exists(spark, options.output):
        raise FileExistsError(options.output)
    graph = StoredGraph(spark, options.graph)
    pairs = spark.read.parquet(options.pairs)
    if options.events:
        graph = graph.after(spark.read.parquet(options.events))
    publish(score_pairs(graph, pairs, options.by), options.output)
    return spark.read.parquet(options.output)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    report = edge_files.reconcile_edge_files(
        spark, options.edges, options.table, options.output, options.by_name
    )
    return report.groupBy("status").count().orderBy("status")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = catalog.all_jobs()[options.job]
    job_kwargs = {"folder": options.state, "pairs_per_wave": options.pairs_per_wave}
    job_kwargs = {name: value for name, value in job_kwargs.items() if value}
    if unsupported := job_kwargs.keys() - catalog.parameters(job):
        raise ValueError(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    if options.output and exists(spark, options.output):
        raise FileExistsError(options.output)
    result = job(spark, options.data, **job_kwargs)
    if not options.output:
        return result
    publish(result, options.output)
    return spark.read.parquet(options.output)
