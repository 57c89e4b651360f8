"""Pipeline that turns raw documents into training shards in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet under
``spark.checkpoint.dir`` and read back by the next stage, so an executor failure recomputes at most
part of one stage. All stages handle empty tables, nulls in any column and texts of any length, and
pass extra columns through unchanged; only the last stage adds columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from linkcast.llm import recipe
from linkcast.llm.decontamination import drop_contaminated
from linkcast.llm.language_id import LanguageIdentifier, has_language
from linkcast.llm.mixing import sample_mixture
from linkcast.llm.near_duplicates import drop_near_duplicates
from linkcast.llm.queries import NUM_SHARDS
from linkcast.llm.sharding import assign_shards
from linkcast.sources.scratch import materialize_step, release
from linkcast.sources.tables import read_table

MIXTURE_SHARE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that match no language.

    Unlabelled documents get their predicted language, which the mixing stage then uses. Ties are
    broken by language name. Texts that are null, empty or contain no letters are dropped.
    Duplicate rows are kept or dropped together.
    """
    return LanguageIdentifier.fit(docs.filter(has_language(col("lang")))).drop_rejected(
        docs
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap in five-word shingles), keeping each cluster's smallest id.

    Duplicate rows are reduced to one. Texts without words never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the text overlaps the ``benchmark`` table.

    Texts without words are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words, as close to the default weights as possible without upsampling.

    Documents are sampled whole. Texts without words are dropped, and a null language or source
    forms its own group. Only duplicate rows tie in the sampling order, and they are kept or dropped
    together.
    """
    nested = docs.select("doc_id", "text", "lang", "source", struct("*").alias("row"))
    return sample_mixture(
        nested, recipe.build_mixture_levels(), share=MIXTURE_SHARE
    ).select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows into 24 shards of roughly equal byte size, setting ``shard`` and ``slot``.

    Null text is treated as empty. Duplicate rows tie and get consecutive slots in the same shard.
    """
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, releasing intermediate outputs once consumed."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
