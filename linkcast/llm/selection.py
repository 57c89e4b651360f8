"""Filter a corpus by a list of document keys while avoiding a shuffle of unlisted documents.

A small list is broadcast. A larger one is broadcast as a Bloom filter of bounded size, and only the
rows that pass the filter are shuffled for the exact join. A list large enough to saturate the
filter is joined to all rows. All three strategies give the same exact result.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from linkcast.llm.joins import document_key
from linkcast.operators.skew import HotKeys
from linkcast.settings import max_broadcast_rows
from linkcast.sources.scratch import materialize

BLOOM_FILTER_BYTES = 64 << 20
_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 16, 2
_BLOOM_NUM_HASHES = 4
# A Spark bitmap holds 2 ** 15 bits.
_BLOOM_BLOCK_WIDTH = 15


def join_documents(df: DataFrame, doc_keys: DataFrame, how: str = "inner") -> DataFrame:
    """Inner, semi or anti join a wide ``df`` to a narrow, materialised table on ``document``.

    ``doc_keys`` has one row per document. Its ``copies`` column estimates the number of matching
    rows in ``df``, so that hot keys can be spread across several tasks.
    """
    num_keys = doc_keys.count()
    if num_keys <= max_broadcast_rows(df.sparkSession):
        return df.join(broadcast(doc_keys), "document", how)
    hot_keys = HotKeys.from_counts(doc_keys, "document", "copies")
    if num_keys * _FEWEST_BITS_PER_KEY > 8 * BLOOM_FILTER_BYTES:
        return hot_keys.lookup(df, doc_keys, "document", how=how)
    candidates, unmatched = _split_by_bloom_filter(df, doc_keys, num_keys)
    joined = hot_keys.lookup(candidates, doc_keys, "document", how=how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that are not in the materialised ``document, copies`` table."""
    return join_documents(_with_document_key(docs), doc_keys, "left_anti").select(
        "row.*"
    )


def select_distinct_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per document in the materialised ``document, copies`` table."""
    matched = join_documents(_with_document_key(docs), doc_keys, "left_semi")
    return matched.dropDuplicates(["document"]).select("row.*")


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("document"), struct("*").alias("row"))


def _split_by_bloom_filter(
    df: DataFrame, doc_keys: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with a blocked Bloom filter."""
    num_bits = min(num_keys * _BITS_PER_KEY, 8 * BLOOM_FILTER_BYTES)
    block = pmod(
        F.hash("document"), lit(max(1, math.ceil(num_bits / (1 << _BLOOM_BLOCK_WIDTH))))
    )
    hashes = (
        shiftright(xxhash64("document"), _BLOOM_BLOCK_WIDTH * i)
        for i in range(_BLOOM_NUM_HASHES)
    )
    bit_positions = [
        key_hash.bitwiseAND((1 << _BLOOM_BLOCK_WIDTH) - 1).cast("int")
        for key_hash in hashes
    ]
    bitmaps = materialize(
        doc_keys.select(
            block.alias("block"), explode(array(*bit_positions)).alias("bit")
        )
        .groupBy("block")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )

    def is_set(bit: Column) -> Column:
        byte = conv(F.hex(substring("bitmap", shiftright(bit, 3) + 1, 1)), 16, 10)
        return getbit(byte.cast("int"), bit % 8).eqNullSafe(1)

    might_contain = reduce(and_, map(is_set, bit_positions))
    probed = df.withColumn("block", block).join(broadcast(bitmaps), "block", "left")
    return probed.filter(might_contain).select(*df.columns), probed.filter(
        ~might_contain
    ).select(*df.columns)
