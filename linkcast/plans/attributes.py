"""Jobs that combine edges from several tables into one, with attributes of any name and type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkcast.functions.pairs import has_both_endpoints
from linkcast.operators.attributes import (
    count_attribute_types,
    pack_attributes,
    infer_variant,
    unpack_attributes,
)
from linkcast.operators.frames import union_by_name
from linkcast.sources.folders import publish_missing
from linkcast.sources.scratch import scratch_path
from linkcast.sources.tables import fingerprint, read_table

_SOURCE_TABLES = ("graph_edges", "link_events", "labeled_pairs")
_ATTRIBUTE_TYPES = {
    "count": "string",
    "event_id": "bigint",
    "relationship": "string",
    "kind": "string",
    "event_time": "timestamp_ntz",
    "logged_at": "timestamp_ntz",
    "pair_id": "bigint",
    "label": "int",
    "fold": "int",
}
_ALL_EDGES_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS origin, * FROM {name} WHERE src IS NOT NULL AND dst IS NOT NULL"
    for name in _SOURCE_TABLES
)


def typed_edge_attributes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store crawled, event and labeled edges in one table, and read back their typed attributes."""
    edges = unpack_attributes(
        _load_or_store_edges(spark, data_dir, folder), _ATTRIBUTE_TYPES
    )
    return edges.select("origin", "src", "dst", *_ATTRIBUTE_TYPES)


TYPED_EDGE_ATTRIBUTES_SQL = (
    f"SELECT origin, src, dst, {', '.join(_ATTRIBUTE_TYPES)} FROM ({_ALL_EDGES_SQL})"
)


def edge_attribute_types(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the stored edges by source, attribute and type to detect schema drift."""
    return count_attribute_types(
        _load_or_store_edges(spark, data_dir, folder), by=["origin"]
    )


EDGE_ATTRIBUTE_TYPES_SQL = rf"""
WITH fields AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (src, dst))::VARCHAR FROM ({_ALL_EDGES_SQL}))
    ON COLUMNS(* EXCLUDE origin) INTO NAME attribute VALUE value
)
SELECT origin, attribute, CASE
    WHEN attribute IN ('event_time', 'logged_at') THEN 'TIMESTAMP_NTZ'
    WHEN attribute IN ('relationship', 'kind') THEN 'STRING'
    WHEN try_cast(value AS BIGINT)::VARCHAR = value THEN 'BIGINT'
    WHEN regexp_full_match(value, '-?([1-9][0-9]*|(0|[1-9][0-9]*)\.[0-9]*[1-9])') THEN 'DECIMAL'
    ELSE 'STRING' END AS type, count(*) AS edges
FROM fields GROUP BY ALL"""


def _load_or_store_edges(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    """Read ``src, dst, attributes, origin`` from ``folder``, writing the table first if missing."""
    tables = {
        name: read_table(spark, data_dir, name).filter(has_both_endpoints())
        for name in _SOURCE_TABLES
    }
    tables["graph_edges"] = tables["graph_edges"].withColumn(
        "count", infer_variant(col("count"))
    )
    packed_dfs = (
        pack_attributes(tables[name]).withColumn("origin", lit(name)) for name in tables
    )
    folder = folder or scratch_path(spark, "typed-edges")
    source_id = f"typed-{fingerprint(spark, data_dir, *_SOURCE_TABLES)}"
    publish_missing(folder, source_id, edges=union_by_name(*packed_dfs))
    return spark.read.parquet(f"{folder}/edges")
