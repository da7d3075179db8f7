"""Language identification using a convolutional network over fixed-length byte windows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.arrays import (
    flatten_bytes,
    parent_indices,
    concat_ranges,
    rebatch_texts,
)
from statloom.llm.byte_cnn import STRIDE, WINDOW_BYTES, ByteCnn, extract_windows
from statloom.llm.corpus import let, text_or_empty, with_struct_fields
from statloom.llm.scratch import checkpoint_result

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_BATCH_BYTES = 1 << 21
_BATCH_WINDOWS = 48


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in code point order and the network trained to classify them."""

    languages: list[str]
    network: ByteCnn | None


def train_language_model(
    labelled_docs: DataFrame,
    max_windows: int = 30_000,
    steps: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on rows with a non-NULL ``lang`` and at least one letter in ``text``.

    The network is fitted on a sample of at most ``max_windows`` windows, balanced across languages
    as far as their data allows. Windows are sampled by hash from all parts of all texts, so the
    model is deterministic given the rows and the seed.
    """
    sample = _sample_windows(labelled_docs, max_windows, seed).toArrow()
    if not sample.num_rows:
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(sample["window"])
    windows = extract_windows(data, offsets[:-1], offsets[1:])
    return LanguageModel(
        languages.tolist(), ByteCnn.train(windows, labels, steps, seed)
    )


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, using only the text.

    Every window of a text is classified. The score is the mean probability across windows,
    weighted by byte count, and ties resolve to the first language. A text that is NULL or has no
    letters gets ``und`` and 0, as does every text if the model has no languages.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([UNDETERMINED, *model.languages])
        for texts in rebatch_texts(arrays, _BATCH_BYTES):
            probs = np.zeros((len(texts), len(labels)))
            if model.network:
                has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                    False
                )
                probs[has_letter, 1:] = _mean_probabilities(
                    texts.filter(has_letter), model.network
                )
            fields = [labels.take(probs.argmax(axis=1)), probs.max(axis=1)]
            yield pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return with_struct_fields(
        docs, predict_language(text_or_empty()), ["lang_pred", "score"]
    )


def _mean_probabilities(texts: pa.Array, network: ByteCnn) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    window_counts = -(-np.diff(offsets) // STRIDE)
    text_indices = parent_indices(window_counts)
    starts = offsets[text_indices] + concat_ranges(0, window_counts) * STRIDE
    stops = offsets[text_indices + 1]
    weights = np.minimum(stops - starts, STRIDE)[:, None]
    totals = np.zeros((len(texts), len(network.biases)))
    for batch_start in range(0, len(starts), _BATCH_WINDOWS):
        batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
        probs = network.probabilities(
            extract_windows(data, starts[batch], stops[batch])
        )
        np.add.at(totals, text_indices[batch], probs * weights[batch])
    return totals / totals.sum(axis=1, keepdims=True)


def _sample_windows(labelled_docs: DataFrame, max_windows: int, seed: int) -> DataFrame:
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    texts = valid_docs.select("lang", F.col("text").cast("binary").alias("bytes"))
    window_counts = texts.groupBy("lang").agg(
        F.sum(F.ceil(F.length("bytes") / STRIDE)).alias("windows")
    )
    # A sample cannot contain more languages than windows, which bounds the broadcast size.
    languages = checkpoint_result(
        window_counts.orderBy(F.desc("windows"), "lang").limit(max_windows)
    )
    sample_rate = max_windows / max(languages.count(), 1) / F.col("windows")

    def sample_starts(text_hash: Column) -> Column:
        starts = F.sequence(F.lit(0), F.length("bytes") - 1, F.lit(STRIDE))
        return F.filter(
            starts,
            lambda start: F.abs(F.xxhash64(text_hash, start) / 2.0**63) <= sample_rate,
        )

    starts = let(F.xxhash64(F.lit(seed), "bytes"), sample_starts)
    windows = let(
        F.col("bytes"),
        lambda data: F.transform(
            starts, lambda start: F.substr(data, start + 1, F.lit(WINDOW_BYTES))
        ),
    )
    texts_with_counts = texts.join(F.broadcast(languages), "lang")
    sample = texts_with_counts.select(
        "lang", F.explode(windows).alias("window")
    ).distinct()
    return sample.orderBy(F.xxhash64("window"), "lang").limit(max_windows)
