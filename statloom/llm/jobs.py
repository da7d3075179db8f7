"""Jobs that run each corpus operator on the tables in a data directory with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import bm25
from statloom.llm.bpe import with_decoded_bytes, with_token_ids
from statloom.llm.corpus import read_table, text_or_empty
from statloom.llm.jaccard_join import with_similar_groups
from statloom.llm.language_id import train_language_model, with_languages
from statloom.llm.lm_scoring import with_lm_scores
from statloom.llm.mixing import with_copies
from statloom.llm.quality import (
    QualityModel,
    fit_quality_model,
    mark_trusted,
    with_quality,
)
from statloom.llm.substring_dedup import with_repeats
from statloom.llm.token_counts import with_token_counts
from statloom.llm.url_filter import ALLOW, BLOCK, BLOCKED_GLOBS, with_url_verdicts

ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

# Source weights cycle through 5, 2, 1. The total budget is 1.5 times the corpus word count.
MIX_CONFIG = {"weights": (5, 2, 1), "total": 1.5, "max_copies": 2}

SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(directory, name)


def fit_quality_model_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model, using documents labelled good and not toxic as the trusted set."""
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return fit_quality_model(mark_trusted(docs, trusted_labels))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and return per-document statistics."""
    deduplicated = with_repeats(read_table(spark, data_dir, "documents"))
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = with_token_ids(docs, ranks_path)
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return with_decoded_bytes(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    sampled = with_copies(
        read_table(spark, data_dir, "documents"), **MIX_CONFIG, seed=seed
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    scored = with_lm_scores(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", "n_words", "n_unknown", "log_score", "perplexity")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    hash_bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", hash_bucket.eqNullSafe(2)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return with_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    grouped = with_similar_groups(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def similar_document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups from ``similar_documents`` along with each document's link count."""
    grouped = with_similar_groups(
        read_table(spark, data_dir, "documents"), count_links=True
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def best_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k BM25 matches in the corpus for each document whose id is divisible by 20."""
    docs = read_table(spark, data_dir, "documents")
    return bm25.search(docs, docs.filter(F.col("doc_id") % 20 == 0), k)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and verdicts, using documents labelled good as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(
        docs, fit_quality_model_from_labels(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "log_ratio")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, then the URL blocklist."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = with_url_verdicts(
        pages, SITE_RULES, dict.fromkeys(BLOCKED_GLOBS, BLOCK)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "glob")


JOBS = (
    repeated_strings,
    bpe_round_trip,
    source_mix,
    language_model_scores,
    document_languages,
    similar_documents,
    similar_document_links,
    best_matches,
    document_token_counts,
    document_quality,
    url_verdicts,
)
