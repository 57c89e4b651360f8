"""Cluster near-duplicates using SuperMinHash signatures, LSH banding, verification and union-find.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no
further cost. Texts are read a second time only for nodes that share an LSH bucket with another.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    struct,
)

from linkcast.llm.bucket_links import ShingleSimilarity, cluster_similar_sets
from linkcast.llm.joins import document_key, lookup, filter_duplicate_keys
from linkcast.llm.selection import (
    join_documents,
    select_distinct_documents,
    exclude_documents,
)
from linkcast.llm.superminhash import band_keys, shingle_sets, compute_signatures
from linkcast.llm.texts import to_list_array, map_text_chunks, text_bytes
from linkcast.operators.skew import broadcast_if_small
from linkcast.sources.scratch import materialize, materialize_step


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 32,
    band_rows: int = 4,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id, document, n_shingles, component_id, component_size, kept`` per document.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, after splitting on
    ASCII whitespace and lowercasing A-Z. A shorter text yields a single shingle. Two documents are
    linked if the Jaccard similarity of their full shingle sets is at least ``min_percent``. With
    the default bands, a pair exactly at the threshold is missed about once in twenty million times.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    ``block_shingles`` limits the size of the shingle sets that a task compares at once.

    Each input row gives one output row. Null and empty texts have no shingles and are never linked,
    and long texts are not truncated. Null ids sort last, different texts with the same id are
    distinct documents, and duplicate rows get identical results. Other columns are ignored. Empty
    input gives empty output.
    """
    sketch = map_text_chunks(
        partial(_sketch, shingle_words, bands, band_rows),
        "size long, digest binary, bands array<long>",
    )
    sketches = docs.select(document_key().alias("document"), sketch.alias("sketch"))
    sketches = materialize(sketches.select("document", "sketch.*"))
    similarity = ShingleSimilarity(shingle_words, min_percent)

    def find_components() -> DataFrame:
        nodes = materialize(_build_nodes(sketches))
        members = materialize(_get_bucket_members(nodes))
        roots = cluster_similar_sets(
            members, _texts(docs, nodes, members), similarity, block_shingles
        )
        return _choose_representatives(nodes, roots)

    components = materialize_step(docs.sparkSession, find_components)
    representative = coalesce("leader", "document")
    return lookup(sketches, components, "digest", "document", "left").select(
        col("document.id").alias("doc_id"),
        "document",
        col("size").alias("n_shingles"),
        representative["id"].alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        (representative == col("document")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row per component found by :func:`find_near_duplicates`, preserving all columns.

    If the kept document has duplicate rows, only one remains. Rows with no words are all kept.
    """
    duplicates = find_near_duplicates(docs, **options).filter("component_size > 1")
    row_counts = duplicates.groupBy("document", "kept").agg(count("*").alias("copies"))
    redundant = materialize(row_counts.filter("NOT kept OR copies > 1"))
    unaffected = exclude_documents(docs, redundant)
    to_dedupe = redundant.filter("kept")
    return (
        unaffected
        if to_dedupe.isEmpty()
        else unaffected.union(select_distinct_documents(docs, to_dedupe))
    )


def _sketch(
    width: int, bands: int, band_rows: int, texts: list[bytes]
) -> dict[str, pa.Array]:
    sets = shingle_sets(texts, width)
    keys = band_keys(compute_signatures(sets, bands * band_rows), bands)
    return {
        "size": pa.array([len(shingles) for shingles in sets], pa.int64()),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        "bands": to_list_array(keys.ravel().view(np.int64), np.full(len(sets), bands)),
    }


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one ``node`` per distinct shingle set, with its ``first`` document and ``copies`` count."""
    sort_key = struct(col("document.id").isNull().alias("unnamed"), "document")
    return (
        sketches.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"), first("bands"))
        .toDF("digest", "size", "first", "copies", "bands")
        .withColumn("node", monotonically_increasing_id())
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node LSH buckets. ``centrality`` sums a node's bucket sizes."""
    entries = nodes.select("node", "size", explode("bands").alias("band"))
    members = filter_duplicate_keys(entries, "band", "node").withColumnRenamed(
        "holders", "bucket_size"
    )
    return members.withColumn(
        "centrality", F.sum("bucket_size").over(Window.partitionBy("node"))
    )


def _texts(docs: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``node, text`` for the candidate nodes that need verification."""
    candidates = nodes.join(members, "node", "left_semi").select(
        "node", "first.document", "copies"
    )
    texts = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    texts = join_documents(texts, materialize(candidates)).select("node", "text")
    return materialize(texts.dropDuplicates(["node"]))


def _choose_representatives(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``digest, leader, component_size`` for shingle sets in multi-row components."""
    assigned = nodes.join(broadcast_if_small(roots), "node", "left").selectExpr(
        "node", "digest", "first", "copies", "coalesce(root, node) AS root"
    )
    components = assigned.groupBy("root").agg(
        F.min("first")["document"].alias("leader"),
        F.sum("copies").alias("component_size"),
    )
    duplicates = lookup(
        assigned, materialize(components.filter("component_size > 1")), "root", "node"
    )
    return duplicates.select("digest", "leader", "component_size")
