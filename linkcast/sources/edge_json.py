"""Edge lists in JSON Lines format: one object per line, with ``src``, ``dst`` and attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    map_concat,
    map_filter,
    struct,
    to_json,
    to_variant_object,
    try_parse_json,
    when,
)

from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.attributes import (
    map_to_variant,
    variant_to_map,
    variant_type_name,
)
from linkcast.sources.folders import staging_path_for, rename


def read_edge_json(spark: SparkSession, path: str) -> DataFrame:
    """Read ``src, dst, attributes, file_name, line`` for every non-blank line in a single scan.

    The ``attributes`` variant holds all other fields with their original types and nesting, so no
    schema inference pass is needed. Endpoints are returned as strings and may be JSON strings or
    integers of up to 38 digits. They are null for other values or if the line is not a JSON object.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        col("value").rlike(r"\S")
    )
    records = lines.select(
        variant_to_map(try_parse_json("value")).alias("fields"),
        "_metadata.file_name",
        "value",
    )
    attributes = map_filter("fields", lambda name, _: ~name.isin(*ENDPOINT_COLUMNS))
    return records.select(
        *(
            _parse_id(col("fields")[endpoint]).alias(endpoint)
            for endpoint in ENDPOINT_COLUMNS
        ),
        map_to_variant(attributes).alias("attributes"),
        "file_name",
        col("value").alias("line"),
    )


def write_edge_json(edges: DataFrame, path: str) -> None:
    """Write ``src, dst, attributes`` to a new folder that :func:`read_edge_json` can read."""
    endpoints = variant_to_map(to_variant_object(struct(*ENDPOINT_COLUMNS)))
    attributes = map_filter(
        variant_to_map(col("attributes")), lambda name, _: ~name.isin(*ENDPOINT_COLUMNS)
    )
    record = map_to_variant(coalesce(map_concat(endpoints, attributes), endpoints))
    staging_path = staging_path_for(edges.sparkSession, path)
    edges.select(to_json(record).alias("line")).write.text(staging_path)
    rename(edges.sparkSession, staging_path, path)


def _parse_id(value: Column) -> Column:
    text = value.cast("string")
    return when(
        (variant_type_name(value) == "STRING") | text.rlike(r"\A-?[0-9]+\z"), text
    )
