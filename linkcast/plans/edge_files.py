"""Jobs that read a folder of edge lists and write tables to an output folder.

With ``by_name``, a job matches fields by each file's header instead of by position, and passes the
other named fields through as columns.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linkcast.functions.measures import POOLED_SCORES, resolve_measure
from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    has_both_endpoints,
    canonical_pair,
)
from linkcast.operators.focus import score_non_neighbors
from linkcast.operators.frames import build_report_spine, union_by_name, total
from linkcast.operators.graph import PropertyGraph, endpoint_vertices
from linkcast.operators.indexing import indexed_graph, vertex_index
from linkcast.operators.multisets import Reconciliation
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.scoring import fill_null_scores
from linkcast.sources.edge_csv import (
    EDGE_COLUMNS,
    EdgeFiles,
    read_edge_csv,
    read_records,
)
from linkcast.sources.edge_json import read_edge_json
from linkcast.sources.folders import exists, publish, publish_missing
from linkcast.sources.scratch import materialize
from linkcast.sources.tables import files_fingerprint
from linkcast.stores.stored_graph import StoredGraph

_log = logging.getLogger(__name__)


def load_edge_files(
    spark: SparkSession, folder: str, output: str, by_name: bool = False
) -> DataFrame:
    """Write the ``edges``, ``vertices`` and ``rejected`` tables, and return a per-file report.

    Records with a missing endpoint are rejected along with their file name. A rerun writes only
    the missing tables. The report has ``file_name, records, edges, rejected, vertices``.
    """
    files = EdgeFiles(spark, folder)
    records = materialize(read_records(files, by_name)).select(
        "*", "edge.src", "edge.dst"
    )
    edges = records.filter(has_both_endpoints())
    rejected = records.filter(~has_both_endpoints())
    publish_missing(
        output,
        _source_id("tables", files, by_name),
        edges=edges.select("edge.*"),
        vertices=endpoint_vertices(edges),
        rejected=rejected.select(*ENDPOINT_COLUMNS, "edge.count", "file_name"),
    )
    counts = union_by_name(
        files.names(),
        edges.selectExpr("file_name", "1L AS records", "1L AS edges"),
        rejected.selectExpr("file_name", "1L AS records", "1L AS rejected"),
        edges.select("file_name", explode_endpoints())
        .distinct()
        .selectExpr("file_name", "1L AS vertices"),
    )
    return counts.groupBy("file_name").agg(*map(total, counts.columns[1:]))


def load_property_graph(spark: SparkSession, folder: str, output: str) -> PropertyGraph:
    """Build and write one graph from files whose columns differ in order and number.

    Each edge has ``src, dst, count, file_name``, with its other named fields in the ``attributes``
    map. Files whose header lacks ``src`` or ``dst`` are skipped and listed in a third table,
    ``unusable_files``. A rerun writes only the missing tables.
    """
    files = EdgeFiles(spark, folder)
    source_id = _source_id("graph", files, by_name=True)
    if unusable_count := files.unusable().count():
        _log.warning(
            "%d files lack src or dst; see %s/unusable_files", unusable_count, output
        )
    edges = files.named_records().filter(has_both_endpoints())
    publish_missing(output, source_id, unusable_files=files.unusable(), edges=edges)
    stored_edges = spark.read.parquet(f"{output}/edges")
    publish_missing(output, source_id, vertices=endpoint_vertices(stored_edges))
    return PropertyGraph.load(spark, output)


def load_json_graph(spark: SparkSession, folder: str, output: str) -> PropertyGraph:
    """Build and write one graph from JSON Lines files, with typed ``attributes`` on each edge.

    Lines with a missing endpoint are listed in a third table, ``rejected``. A rerun writes only
    the missing tables.
    """
    rejected_line = when(~has_both_endpoints(), col("line"))
    records = materialize(
        read_edge_json(spark, folder).withColumn("line", rejected_line)
    )
    edges = records.filter(has_both_endpoints()).drop("line")
    publish_missing(
        output,
        f"json-{files_fingerprint(spark, folder)}",
        edges=edges,
        vertices=endpoint_vertices(edges),
        rejected=records.filter(~has_both_endpoints()).select("file_name", "line"),
    )
    return PropertyGraph.load(spark, output)


def reconcile_edge_files(
    spark: SparkSession, folder: str, table: str, output: str, by_name: bool = False
) -> DataFrame:
    """Reconcile crawled edges one-to-one with a Parquet ``table``, and return a per-pair report.

    Edges must have both endpoints, and match on ``src, dst, count`` as exact strings. Unmatched
    rows, including duplicates, are written to ``crawl_only`` and ``stored_only``. A rerun writes
    only the missing tables. For the report, see :meth:`Reconciliation.by_edge`.
    """
    files = EdgeFiles(spark, folder)
    edge_dfs = read_records(files, by_name).select("edge.*"), spark.read.parquet(table)
    reconciliation = Reconciliation(
        *(
            edges.filter(has_both_endpoints()).select(*EDGE_COLUMNS)
            for edges in edge_dfs
        )
    )
    source_id = (
        f"{_source_id('reconciled', files, by_name)}-{files_fingerprint(spark, table)}"
    )
    publish_missing(
        output,
        source_id,
        crawl_only=reconciliation.left_only(),
        stored_only=reconciliation.right_only(),
    )
    return reconciliation.by_edge("crawl", "stored")


def index_edge_files(
    spark: SparkSession, folder: str, output: str, by_name: bool = False
) -> PropertyGraph:
    """Store the graph with dense numeric ids: ``vertices(id, node)``, ``edges(src, dst, count)``.

    The numbering depends on nothing but the ids, so a rerun that writes only the missing table
    agrees with the one that is there.
    """
    files = EdgeFiles(spark, folder)
    edges = materialize(
        read_records(files, by_name).select("edge.*").filter(has_both_endpoints())
    )
    graph = indexed_graph(edges, materialize(vertex_index(endpoint_vertices(edges))))
    return graph.save(output, _source_id("indexed", files, by_name))


def bucket_edge_files(
    spark: SparkSession,
    folder: str,
    output: str,
    buckets: int | None = None,
    by_name: bool = False,
) -> StoredGraph:
    """Write the graph in sorted buckets for pair scoring. A rerun writes only what is missing."""
    files = EdgeFiles(spark, folder)
    graph = Neighborhoods(read_records(files, by_name).select("edge.*"))
    return StoredGraph.save(
        graph, output, _source_id("bucketed", files, by_name), buckets
    )


def predict_from_edge_files(
    spark: SparkSession,
    folder: str,
    focus: str,
    output: str,
    by: str = "adamic_adar_score",
    by_name: bool = False,
) -> DataFrame:
    """Score every potential link of the vertex ``focus`` and write them by descending score.

    ``output`` must not already exist. The table has ``src < dst`` and the four pooled scores, with
    nulls filled with 0. Any other measure passed as ``by`` is added as an extra column.
    """
    rank_measure = resolve_measure(by.lower())
    if exists(spark, output):
        raise FileExistsError(output)
    score_cols = list(dict.fromkeys([*POOLED_SCORES, rank_measure.name]))
    graph = Neighborhoods(read_edge_csv(spark, folder, by_name))
    scored = score_non_neighbors(
        graph, build_report_spine(spark, "id", [focus]), score_cols
    )
    links = fill_null_scores(scored, *score_cols).select(
        *canonical_pair("focus", "candidate"), *score_cols
    )
    publish(links.orderBy(rank_measure.comparable().desc(), *ENDPOINT_COLUMNS), output)
    return spark.read.parquet(output)


def _source_id(output_kind: str, files: EdgeFiles, by_name: bool) -> str:
    return f"{output_kind}{'-by-name' if by_name else ''}-{files.fingerprint()}"
