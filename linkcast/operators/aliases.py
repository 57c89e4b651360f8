"""Resolve string ids that are alternative spellings of the same vertex."""

from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    pandas_udf,
    regexp_replace,
    trim,
)

from linkcast.functions.pairs import ENDPOINT_COLUMNS, has_both_endpoints
from linkcast.operators.graph import endpoint_vertices
from linkcast.operators.skew import HotKeys
from linkcast.sources.scratch import materialize


def find_aliases(edges: DataFrame) -> DataFrame:
    """Map each non-canonical spelling to its canonical id, as ``alias, id``.

    Spellings may differ in leading and trailing spaces, case, Unicode composition and, for
    all-digit ids, leading zeros. The canonical id is the spelling that occurs most often as an
    edge endpoint, with ties broken by the smallest value.
    """
    endpoints = endpoint_vertices(edges.where(has_both_endpoints()), distinct=False)
    spellings = materialize(
        endpoints.groupBy("id").count().withColumn("form", _normalize_id("id"))
    )
    canonical_ids = (
        spellings.groupBy("form")
        .agg(expr("min((-count, id)).id AS kept"), count("*").alias("spellings"))
        .where("spellings > 1")
    )
    matched = HotKeys.of(spellings, "form").lookup(spellings, canonical_ids, "form")
    return matched.where("id != kept").selectExpr("id AS alias", "kept AS id")


def rewire(edges: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace aliased endpoints with canonical ids and flag the changed edges as ``rewired``.

    Edges with a missing endpoint are dropped.
    """
    valid_edges = edges.where(has_both_endpoints())
    hot_keys = HotKeys.of(valid_edges, *ENDPOINT_COLUMNS)
    canonical_cols = {endpoint: f"_{endpoint}_kept" for endpoint in ENDPOINT_COLUMNS}
    for endpoint, col_name in canonical_cols.items():
        valid_edges = hot_keys.lookup(
            valid_edges, aliases.toDF(endpoint, col_name), endpoint, how="left"
        )
    resolved_endpoints = {
        endpoint: coalesce(col_name, endpoint)
        for endpoint, col_name in canonical_cols.items()
    }
    is_rewired = coalesce(*canonical_cols.values()).isNotNull().alias("rewired")
    return valid_edges.withColumns(resolved_endpoints).select(
        *edges.drop("rewired").columns, is_rewired
    )


def _normalize_id(col_name: str) -> Column:
    """Return the normalized form shared by all spellings of an id."""

    @pandas_udf("string")
    def fold_case(texts: pd.Series) -> pd.Series:
        # Spark has no built-in function for Unicode canonical caseless matching.
        return texts.map(
            lambda text: normalize("NFD", normalize("NFD", text).casefold())
        )

    return regexp_replace(fold_case(trim(col_name)), r"\A0+(?=[0-9]+\z)", "")
