"""Incrementally maintain token totals by source, language and tokenizer using signed deltas."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from linkcast.llm.selection import join_documents
from linkcast.llm.token_counts import Vocabulary, count_tokens
from linkcast.operators.frames import union_by_name, total
from linkcast.operators.skew import broadcast_if_small
from linkcast.sources.scratch import materialize, short_lived_scratch
from linkcast.stores.batch_table import BatchTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")
_NUM_ID_RANGES = 32
_ENTRY_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_docs long, n_tokens long,"
    " digest long, level string"
)


class TokenLedger:
    """A persistent table of signed counts, appended to in numbered batches.

    An insert adds a document's counts, a delete retracts its stored counts, and an update does
    both. Each batch atomically writes these entries along with their per-group aggregates. Totals
    are read from the aggregates only, and texts are never recounted. Most entries are stored sorted
    by id, so a commit can skip files and pages outside the id ranges it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(
            spark,
            folder,
            _ENTRY_SCHEMA,
            merge=_net_entries,
            partition_by=["level"],
            sort_by=["level", "doc_id"],
        )

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch of changes idempotently; return False if ``batch_id`` is already committed.

        ``counts`` (``doc_id, source, lang, tokenizer, n_tokens``) upserts documents per tokenizer.
        ``deleted`` (``doc_id``) removes documents for all tokenizers and is applied first; unknown
        ids are ignored. Batch ids must be increasing.

        A null source, language or tokenizer forms its own group, and a null count is treated as 0.
        Rows are deduplicated by document and tokenizer, keeping the highest token count and
        breaking ties by greatest source, then language. Rows with a null id are all counted but
        cannot be changed later. Other columns are ignored, and an empty batch changes no totals.
        """
        if batch_id in self._table:
            return False
        stored = self._table.read().filter("level = 'document'").drop("level")
        with short_lived_scratch(self._table.spark):
            upserts = materialize(
                stored.limit(0) if counts is None else _aggregate_per_document(counts)
            )
            deleted_ids = (upserts.limit(0) if deleted is None else deleted).select(
                "doc_id"
            )
            deltas = upserts.unionByName(self._retractions(upserts, deleted_ids))
            stack_expr = expr(
                "stack(2, 'document', doc_id, digest, 'group', NULL, NULL)"
            )
            levels = stack_expr.alias("level", "doc_id", "digest")
            entries = deltas.select(*GROUP_COLUMNS, "n_docs", "n_tokens", levels)
            self._table.append(_net_entries(entries), batch_id)
        return True

    def sync(self, docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> bool:
        """Reconcile the ledger with a full snapshot; return whether anything changed.

        Inserted, updated and deleted documents are detected by comparing digests, and only inserts
        and updates are tokenized. An interrupted run commits nothing, and reruns are idempotent.
        Rows with a null id keep their counts from the first batch. See also :meth:`commit`.
        """
        batch_id = self._table.next_number()
        versions = sorted(v.version for v in vocabularies)
        column_hashes = (xxhash64(name) for name in ("text", "source", "lang"))
        digest = xxhash64(*column_hashes, lit(" ".join(versions))).alias("digest")
        docs = docs.select(col("doc_id").cast("long"), "source", "lang", "text", digest)
        if batch_id == 0:
            return self.commit(
                batch_id, count_tokens(docs, vocabularies, carry=["digest"])
            )

        with short_lived_scratch(self._table.spark):
            keyed_docs = docs.withColumn("document", struct("doc_id", "digest"))
            upsert_keys, changed_ids = self._differences(docs)
            if upsert_keys.isEmpty() and changed_ids.isEmpty():
                return False
            upserts = join_documents(keyed_docs, upsert_keys, "left_semi").hint(
                "rebalance"
            )
            return self.commit(
                batch_id,
                count_tokens(upserts, vocabularies, carry=["digest"]),
                changed_ids,
            )

    def totals(self, before: int | None = None) -> DataFrame:
        """Return ``source, lang, tokenizer, n_docs, n_tokens``, optionally ``before`` a given batch.

        Groups with no remaining documents are omitted.
        """
        return (
            self._table.read(before)
            .filter("level = 'group'")
            .drop("level", "doc_id", "digest")
        )

    def _differences(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ``document, copies`` to count and the ``doc_id`` to retract for changed ids."""
        stored = (
            self._table.read().filter("level = 'document'").select("doc_id", "digest")
        )
        versions = materialize(
            union_by_name(docs.selectExpr("doc_id", "digest", "1 AS copies"), stored)
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id", "digest")
            .agg(total("copies"), expr("count(copies) IN (0, count(*)) AS differs"))
        )
        changed_ids = materialize(
            versions.filter("differs").select("doc_id").distinct()
        )
        current = versions.filter("copies > 0").join(changed_ids, "doc_id", "left_semi")
        return (
            materialize(current.selectExpr("(doc_id, digest) AS document", "copies")),
            changed_ids,
        )

    def _retractions(self, upserts: DataFrame, deleted_ids: DataFrame) -> DataFrame:
        """Return the negated stored counts of updated and deleted documents."""
        tombstones = deleted_ids.withColumn("gone", lit(True))
        changes = union_by_name(upserts.select("doc_id", "tokenizer"), tombstones)
        changed_docs = changes.groupBy("doc_id").agg(
            collect_set(struct("tokenizer")).alias("revised"),
            F.max("gone").alias("gone"),
        )
        changed_docs = materialize(changed_docs.filter("doc_id IS NOT NULL"))
        range_filter, changed_docs = _doc_id_range_filter(
            changed_docs
        ), broadcast_if_small(changed_docs)

        def filter_affected(entries: DataFrame) -> DataFrame:
            return (
                entries.filter("level = 'document'")
                .filter(range_filter)
                .join(changed_docs, "doc_id")
                .filter("gone OR array_contains(revised, struct(tokenizer))")
            )

        return self._table.read(narrow=filter_affected).selectExpr(
            "doc_id",
            "digest",
            *GROUP_COLUMNS,
            "-n_docs AS n_docs",
            "-n_tokens AS n_tokens",
        )


def _doc_id_range_filter(changed_docs: DataFrame) -> Column:
    """Build a pushdown predicate from a few ``doc_id`` ranges that cover all changed ids."""
    bounds = F.min("doc_id"), F.max("doc_id")
    min_id, max_id = changed_docs.agg(*bounds).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright("doc_id", ((max_id - min_id) // _NUM_ID_RANGES).bit_length())
    ranges = changed_docs.groupBy(bucket).agg(*bounds).collect()
    return reduce(or_, (col("doc_id").between(low, high) for _, low, high in ranges))


def _aggregate_per_document(counts: DataFrame) -> DataFrame:
    counts = counts.select(
        col("doc_id").cast("long"),
        (
            col("digest")
            if ("digest", "bigint") in counts.dtypes
            else expr("0L AS digest")
        ),
        *(col(name).cast("string") for name in GROUP_COLUMNS),
        coalesce(col("n_tokens").cast("long"), lit(0)).alias("n_tokens"),
    )
    deduplicated = (
        counts.withColumn(
            "unnamed", expr("IF(doc_id IS NULL, (n_tokens, source, lang), NULL)")
        )
        .groupBy("doc_id", "tokenizer", "unnamed")
        .agg(
            expr("max((n_tokens, source, lang, digest)) AS best"),
            count("*").alias("rows"),
        )
    )
    n_docs_expr = "IF(doc_id IS NULL, rows, 1) AS n_docs"
    doc_counts = deduplicated.selectExpr("doc_id", "tokenizer", "best.*", n_docs_expr)
    return doc_counts.withColumn("n_tokens", col("n_docs") * col("n_tokens"))


def _net_entries(entries: DataFrame) -> DataFrame:
    """Sum signed entries per key and drop those that net to zero."""
    sums = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    net = entries.groupBy("level", "doc_id", "digest", *GROUP_COLUMNS).agg(*sums)
    return net.filter("n_docs != 0 OR n_tokens != 0")
