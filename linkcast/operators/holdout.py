"""Holdout split with balanced negative sampling, for graphs with no future links to test on."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linkcast.algorithms.forests import spanning_forest
from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    has_distinct_endpoints,
    canonical_pair,
)
from linkcast.operators.frames import require_columns, union_by_name
from linkcast.operators.graph import endpoint_vertices
from linkcast.operators.indexing import vertex_index
from linkcast.operators.ordering import number_rows
from linkcast.operators.passes import task_count
from linkcast.operators.skew import HotKeys, salted_distinct_join, deduplicate_hot_rows
from linkcast.sources.scratch import materialize

_NAME_COLUMNS = ("src_name", "dst_name")


def split_links(edges: DataFrame, holdout_one_in: int = 10, seed: int = 0) -> DataFrame:
    """Split links into ``observed`` and ``hidden``, and sample ``non_link`` pairs as negatives.

    Returns ``src, dst, role`` with ``src < dst``. One link in ``holdout_one_in``, rounded down, is
    held out. These are sampled from outside a random spanning forest, so the observed links keep
    every component connected; if there are too few non-forest links, all of them are held out. An
    equal number of unlinked pairs is sampled uniformly, or all of them if there are fewer.

    Direction, duplicates, self-loops and null endpoints are ignored. Sampling is hash-based, so the
    split depends only on the links and the seed.
    """
    require_columns(edges, "edges", *ENDPOINT_COLUMNS)
    pairs = edges.filter(has_distinct_endpoints()).select(*canonical_pair())
    index = materialize(vertex_index(endpoint_vertices(pairs)))
    encoded = materialize(_encode_links(pairs, index))
    links = encoded.select(*ENDPOINT_COLUMNS)
    forest = materialize(
        spanning_forest(links, xxhash64(lit(f"forest {seed}"), *ENDPOINT_COLUMNS))
    )
    num_eligible = links.count() - forest.count()
    sample_size = min(links.count() // holdout_one_in, num_eligible)
    holdout, prefilter = _sample_holdout_links(
        links, forest, sample_size, num_eligible, seed
    )

    negatives = materialize(
        _sample_negative_pairs(links, index.count(), sample_size, seed)
    )
    hot_keys = HotKeys.of(negatives, *ENDPOINT_COLUMNS)
    for endpoint, name_column in zip(ENDPOINT_COLUMNS, _NAME_COLUMNS):
        negatives = hot_keys.lookup(
            negatives, index.toDF(name_column, endpoint), endpoint
        )
    sampled = union_by_name(
        encoded.filter(prefilter).join(
            holdout.withColumn("role", lit("hidden")), list(ENDPOINT_COLUMNS), "left"
        ),
        negatives.withColumn("role", lit("non_link")),
    )
    labeled = union_by_name(
        materialize(sampled.select(*_NAME_COLUMNS, "role")),
        encoded.filter(~prefilter).select(*_NAME_COLUMNS),
    )
    return labeled.toDF(*ENDPOINT_COLUMNS, "role").fillna("observed", ["role"])


def _encode_links(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Deduplicate and encode the pairs, keeping original ids as ``src_name`` and ``dst_name``."""
    spark = pairs.sparkSession
    hot_keys = HotKeys.of(pairs, *ENDPOINT_COLUMNS)
    num_tasks = max(
        task_count(spark, pairs.count()), spark.sparkContext.defaultParallelism
    )
    links, (src_key, dst_key) = (
        deduplicate_hot_rows(pairs).toDF(*_NAME_COLUMNS),
        _NAME_COLUMNS,
    )
    links = salted_distinct_join(
        links,
        index.toDF(src_key, "src"),
        [src_key],
        hot_keys.split(src_key, by=dst_key),
        num_tasks,
    )
    return hot_keys.lookup(links, index.toDF(dst_key, "dst"), dst_key)


def _sample_holdout_links(
    links: DataFrame, forest: DataFrame, sample_size: int, num_eligible: int, seed: int
) -> tuple[DataFrame, Column]:
    """Return the ``sample_size`` non-forest links with the lowest hashes, and the prefilter used.

    Every sampled link passes the prefilter. Hashes are uniform, so few links pass it, and only
    those are shuffled and sorted.
    """
    link_hash = xxhash64(lit(f"hide {seed}"), *ENDPOINT_COLUMNS)
    fraction = (1.1 * sample_size + 100) / max(num_eligible, 1)
    while True:
        prefilter = link_hash <= (fraction - 0.5) * 2.0**64
        candidates = materialize(
            links.filter(prefilter).join(
                forest.filter(prefilter), list(ENDPOINT_COLUMNS), "left_anti"
            )
        )
        if candidates.count() >= sample_size:
            return (
                _first(candidates.withColumn("draw", link_hash), sample_size),
                prefilter,
            )
        fraction *= 2


def _sample_negative_pairs(
    links: DataFrame, num_vertices: int, sample_size: int, seed: int
) -> DataFrame:
    """Return the first ``sample_size`` distinct unlinked pairs in a sequence of uniform draws."""
    spark = links.sparkSession
    num_unlinked = num_vertices * (num_vertices - 1) // 2 - links.count()
    sample_size = min(sample_size, num_unlinked)
    if not sample_size:
        return links.limit(0)
    # Use the expected number of draws plus a margin, so that one attempt is usually enough.
    num_draws = (
        math.ceil(
            1.1 * num_vertices**2 / 2 * -math.log1p(-sample_size / (num_unlinked + 1))
        )
        + 100
    )
    endpoints = [
        pmod(xxhash64(lit(f"{endpoint} {seed}"), "id"), num_vertices).alias(endpoint)
        for endpoint in ENDPOINT_COLUMNS
    ]
    while True:
        candidates = materialize(
            spark.range(num_draws)
            .select("id", *endpoints)
            .filter(has_distinct_endpoints())
            .groupBy(*canonical_pair())
            .agg(F.min("id").alias("draw"))
            .join(links, list(ENDPOINT_COLUMNS), "left_anti")
        )
        if candidates.count() >= sample_size:
            return _first(candidates, sample_size)
        num_draws *= 2


def _first(pairs: DataFrame, limit: int) -> DataFrame:
    return (
        number_rows(pairs, "turn", ["draw", *ENDPOINT_COLUMNS])
        .filter(col("turn") <= limit)
        .select(*ENDPOINT_COLUMNS)
    )
