"""A five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve their input columns, including any extra ones, and every
stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.bpe import with_decoded_bytes, with_token_ids
from statloom.llm.corpus import read_table, text_or_empty
from statloom.llm.jaccard_join import drop_near_duplicates
from statloom.llm.jobs import (
    ENCODING_RANKS,
    MIX_CONFIG,
    fit_quality_model_from_labels,
    resolve_tokenizer_path,
)
from statloom.llm.mixing import mix_sources
from statloom.llm.quality import drop_low_quality
from statloom.llm.scratch import scratch_space
from statloom.llm.substring_dedup import remove_repeats
from statloom.workspace import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with NULL or empty text.

    Documents marked as good in the ``labels`` table form the reference set. Duplicate rows get
    the same result.
    """
    return drop_low_quality(
        docs, fit_quality_model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group (NULLs last)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and recompute ``n_chars``.

    The first occurrence is kept, and documents that become empty are dropped. Texts that were
    already NULL or empty pass through unchanged.
    """
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including NULL, to its target. Drop empty texts."""
    return mix_sources(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips. NULL yields no tokens."""
    ranks_path = resolve_tokenizer_path(ENCODING_RANKS)
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    encoded_df = with_token_ids(
        docs.select("doc_id", "text", "lang", "source", text_hash), ranks_path
    )
    return with_decoded_bytes(encoded_df, ranks_path).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.xxhash64("decoded") == F.col("text_hash")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_near_duplicates", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared directory and read back by the next
    stage. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
