"""Cluster similar shingle sets within LSH buckets, without enumerating every candidate pair.

The resulting clusters are the same as those from an all-pairs comparison in every bucket.

1. Compare every member with its bucket's pivot, the most central member. This resolves buckets of
   two, and buckets of near-duplicates of any size.
2. Buckets that still span several clusters mostly hold texts that share boilerplate. An exact
   prefix filter on each set's rarest shingles prunes the sets that cannot match another cluster.
3. Compare the remaining sets block by block, using matrix products inside tasks that return only a
   spanning tree of each cluster. Texts from the same template share a bucket in nearly every band,
   so overlapping buckets are merged first to compare such texts only once.

A node is a distinct shingle set. ``members`` has the columns ``band, node, size``, and ``texts``
has ``node, text`` with one representative text per set.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from linkcast.llm.joins import lookup, filter_duplicate_keys
from linkcast.llm.superminhash import shingle_sets
from linkcast.llm.texts import changes, to_list_array, map_text_chunks
from linkcast.llm.union_find import LINKS_SCHEMA, find_roots, run_union_find
from linkcast.operators.skew import HotKeys, broadcast_if_small, salted_join
from linkcast.settings import shuffle_partitions
from linkcast.sources.scratch import materialize

_SHINGLES_PER_TASK = 1 << 19
_COLUMNS_AT_ONCE = 1024
_ROWS_AT_ONCE = 128
_LEAST_WEIGHT = 256


class ShingleSimilarity(NamedTuple):
    """A Jaccard similarity threshold of ``percent`` for sets of ``width``-word shingles."""

    width: int
    percent: int

    def holds(self, overlap, first_size, second_size):
        """Check whether two sets meet the threshold. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (
            first_size + second_size
        )


def cluster_similar_sets(
    members: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    block_shingles: int,
) -> DataFrame:
    """Return ``node, root`` for every set connected to a smaller node id by verified links.

    ``members`` must be materialized and also have ``bucket_size`` and ``centrality``, which is used
    to choose pivots.
    """
    roots = find_roots(materialize(_link_to_pivots(members, texts, similarity)))
    large_buckets = members.filter("bucket_size > 2").join(
        broadcast_if_small(roots), "node", "left"
    )
    large_buckets = large_buckets.selectExpr(
        "band", "node", "size", "coalesce(root, node) AS root"
    )
    unresolved = materialize(_filter_multi_group_keys(large_buckets, "band"))
    if unresolved.isEmpty():
        return roots
    candidates = materialize(
        _apply_prefix_filter(unresolved.drop("band").distinct(), texts, similarity)
    )
    if candidates.isEmpty():
        return roots
    remaining = materialize(unresolved.join(broadcast_if_small(candidates), "node"))
    merged = materialize(_merge_overlapping_buckets(remaining, block_shingles))
    links = _block_links(merged, texts, similarity, block_shingles)
    return find_roots(materialize(links).unionByName(roots))


def _link_to_pivots(
    members: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Link members to their bucket's pivot if they are similar to it.

    Members are hash-partitioned across tasks, and a pivot's text is sent once to each task that
    needs it.
    """
    most_central = F.min(struct(-col("centrality"), "size", "node")).alias("best")
    pivots = members.groupBy("band").agg(most_central)
    pivots = materialize(
        pivots.selectExpr("band", "best.node AS pivot", "best.size AS pivot_size")
    )
    sizes = col("size"), col("pivot_size")
    pairs = materialize(
        lookup(members, pivots, "band", "node")
        .filter((col("node") != col("pivot")) & similarity.holds(least(*sizes), *sizes))
        .selectExpr("node", "pivot", "size + pivot_size AS shingles")
        .distinct()
    )
    total_shingles = pairs.agg(F.sum("shingles")).first()[0] or 0
    num_tasks = max(1, math.ceil(total_shingles / _SHINGLES_PER_TASK))
    pairs = pairs.select(
        "node", "pivot", pmod(xxhash64("node"), lit(num_tasks)).alias("task")
    )
    task_nodes = pairs.select(explode(array("node", "pivot")).alias("node"), "task")
    task_texts = _join_texts(task_nodes.distinct(), texts, "task")
    return (
        pairs.groupBy("task")
        .cogroup(task_texts.toDF(*task_texts.columns).groupBy("task"))
        .applyInArrow(
            lambda left, right: _verify_pairs(similarity, left, right), LINKS_SCHEMA
        )
    )


def _join_texts(nodes: DataFrame, texts: DataFrame, place: str) -> DataFrame:
    """Join each node to its text, salting hot nodes by the ``place`` column to avoid skew."""
    return salted_join(
        nodes, texts, ["node"], HotKeys.of(nodes, "node").split("node", by=place)
    )


def _verify_pairs(
    similarity: ShingleSimilarity, pairs: pa.Table, texts: pa.Table
) -> pa.Table:
    sets = shingle_sets(texts["text"].to_pylist(), similarity.width)
    sets = dict(zip(texts["node"].to_pylist(), sets))

    def is_similar(node: int, pivot: int) -> bool:
        intersection = np.intersect1d(sets[node], sets[pivot], assume_unique=True)
        return similarity.holds(len(intersection), len(sets[node]), len(sets[pivot]))

    nodes = pairs["node"].to_numpy()
    pivots = pairs["pivot"].to_numpy()
    is_match = np.fromiter(map(is_similar, nodes, pivots), bool)
    return run_union_find(nodes[is_match], pivots[is_match])


def _filter_multi_group_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` appears in more than one cluster."""
    mixed_keys = (
        rows.groupBy(key).agg(expr("min(root) < max(root) AS mixed")).filter("mixed")
    )
    return lookup(rows, materialize(mixed_keys.select(key)), key, "node")


def _apply_prefix_filter(
    nodes: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the ids of the ``nodes`` (``node, size, root``) that may match another cluster.

    With shingles ordered from rare to frequent, the overlap of two sets is bounded by either set's
    suffix from their first common shingle. That suffix must be long enough to meet the threshold
    against the smallest possible partner.
    """

    def compute_shingles(chunk: list[bytes]) -> dict[str, pa.Array]:
        sets = shingle_sets(chunk, similarity.width)
        return {
            "all": to_list_array(
                np.concatenate(sets).view(np.int64), [len(s) for s in sets]
            )
        }

    shingles = explode(
        map_text_chunks(compute_shingles, "all array<long>")["all"]
    ).alias("shingle")
    node_texts = texts.join(broadcast_if_small(materialize(nodes)), "node")
    postings = node_texts.select("node", "size", "root", shingles)
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    suffix_length, size = col("rest"), col("size")
    prefixes = materialize(
        filter_duplicate_keys(postings, "shingle", "node")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(similarity.holds(suffix_length, size, suffix_length))
    )
    # For each shingle, find the smallest set containing it and the smallest in a different cluster.
    min_sizes = prefixes.groupBy("shingle", "root").agg(F.min("size").alias("size"))
    size_rank = row_number().over(Window.partitionBy("shingle").orderBy("size", "root"))
    smallest_two = (
        min_sizes.withColumn("place", size_rank).filter("place <= 2").groupBy("shingle")
    )
    partners = smallest_two.agg(
        expr("min_by(root, place) AS first_root"),
        expr("min(size) AS first_size"),
        expr("min(size) FILTER (WHERE place = 2) AS second_size"),
    ).filter("second_size IS NOT NULL")
    partner_size = expr("IF(root = first_root, second_size, first_size)")
    candidates = lookup(prefixes, materialize(partners), "shingle", "node")
    return (
        candidates.filter(similarity.holds(suffix_length, size, partner_size))
        .select("node")
        .distinct()
    )


def _merge_overlapping_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    """Merge buckets connected by shared members, where doing so reduces text replication."""
    weight = F.sum(greatest("size", lit(_LEAST_WEIGHT)))
    copy_cost = (weight.cast("double") * ceil(weight / block_shingles)).alias("copied")
    buckets = materialize(
        members.groupBy("band").agg(F.min("node").alias("first"), copy_cost)
    )
    bucket_members = lookup(members, buckets, "band", "node")
    components = find_roots(
        materialize(bucket_members.selectExpr("node", "first AS root").distinct())
    )

    def add_component(rows: DataFrame, salt_col: str) -> DataFrame:
        joined = lookup(
            rows, components.toDF("first", "crowd"), "first", salt_col, "left"
        )
        return joined.withColumn("crowd", coalesce("crowd", "first"))

    bucket_members = materialize(add_component(bucket_members, "node"))
    merged_costs = (
        bucket_members.select("crowd", "node", "size")
        .distinct()
        .groupBy("crowd")
        .agg(copy_cost)
    )
    unmerged_costs = (
        add_component(buckets, "band")
        .groupBy("crowd")
        .agg(F.sum("copied").alias("apart"))
    )
    merge_flags = merged_costs.join(unmerged_costs, "crowd").selectExpr(
        "crowd", "copied < apart AS merges"
    )
    return (
        lookup(bucket_members, materialize(merge_flags), "crowd", "node")
        .selectExpr("IF(merges, crowd, band) AS band", "node", "size", "root")
        .distinct()
    )


def _block_links(
    members: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    block_shingles: int,
) -> DataFrame:
    """Split each bucket into blocks and compare them pairwise. Duplicate buckets are compared once.

    A bucket's largest cluster gets dedicated trailing blocks, which need no comparison with each
    other.
    """
    clusters = members.groupBy("band", "root").agg(
        F.sum(greatest("size", lit(_LEAST_WEIGHT))).alias("weight"),
        bit_xor(xxhash64("node")).alias("digest"),
    )
    buckets = clusters.groupBy("band").agg(
        expr("max((weight, root)).root AS largest"),
        expr(f"ceil((sum(weight) - max(weight)) / {block_shingles}) AS mixed_blocks"),
        expr(f"ceil(max(weight) / {block_shingles}) AS own_blocks"),
        bit_xor("digest").alias("digest"),
    )
    buckets = materialize(
        buckets.filter("mixed_blocks > 0").dropDuplicates(["largest", "digest"])
    )
    dedicated_block_sql = "mixed_blocks + pmod(hash(node), own_blocks)"
    block_sql = (
        f"IF(root = largest, {dedicated_block_sql}, pmod(hash(node), mixed_blocks))"
    )
    partner_blocks_sql = (
        "sequence(0L, mixed_blocks + IF(root = largest, 0, own_blocks) - 1)"
    )
    block_assignments = lookup(members, buckets, "band", "node").selectExpr(
        "band",
        "node",
        "root",
        f"{block_sql} AS block",
        f"explode({partner_blocks_sql}) AS other",
    )
    return (
        _join_texts(block_assignments, texts, "other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .select("band", "low", "high", "block", "root", "text")
        .repartition(shuffle_partitions(members.sparkSession), "band", "low", "high")
        .groupBy("band", "low", "high")
        .applyInArrow(lambda rows: _compare_blocks(similarity, rows), LINKS_SCHEMA)
    )


def _compare_blocks(similarity: ShingleSimilarity, rows: pa.Table) -> pa.Table:
    sets = shingle_sets(rows["text"].to_pylist(), similarity.width)
    sizes = np.array([len(s) for s in sets])
    roots = rows["root"].to_numpy()
    blocks = rows["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == rows[side].to_numpy()) for side in ("low", "high")
    )
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_run_start = changes(shingles[order])
    columns = np.cumsum(is_run_start) - 1
    # Only shingles that occur in more than one cluster can contribute to a new link.
    is_cross_cluster = np.isin(
        columns, columns[changes(roots[set_ids]) & ~is_run_start]
    )
    set_ids = set_ids[is_cross_cluster]
    columns = np.cumsum(is_run_start[is_cross_cluster]) - 1

    overlaps = np.zeros((len(left), len(right)), np.int32)
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _COLUMNS_AT_ONCE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_AT_ONCE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_AT_ONCE, num_columns - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    nodes = parents = np.zeros(0, np.int64)
    for start in range(0, len(left), _ROWS_AT_ONCE):
        batch = slice(start, start + _ROWS_AT_ONCE)
        left_idx, right_idx = np.nonzero(
            similarity.holds(overlaps[batch], sizes[left[batch], None], sizes[right])
        )
        endpoints = np.append(nodes, roots[left[batch][left_idx]]), np.append(
            parents, roots[right[right_idx]]
        )
        nodes, parents = map(np.asarray, run_union_find(*endpoints).columns)
    return run_union_find(nodes, parents)
