"""Tests for BPE encoding, decoding and token counts against reference tokenizer libraries."""

import hashlib
from functools import cache

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statloom.llm import jobs
from statloom.llm.bpe import with_decoded_bytes, with_token_ids
from statloom.llm.bpe_words import SPLIT_PATTERN, encode_word, read_ranks, split_words
from statloom.llm.token_counts import with_token_counts
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, edge_case_rows
from tests.support import make_df

_FRAGMENTS = [
    *" \n\t\x85\xa0\x1c'stl1.é你🙂",
    "  ",
    "the",
    "'re",
    "\N{EM SPACE}",
    "aaa",
]
tricky_text = st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join)

# Libraries use different Unicode versions and disagree on recently assigned characters.
assigned_text = st.text(st.characters(exclude_categories=["Cn", "Cs"]))


@pytest.fixture(scope="module")
def ranks_file():
    return jobs.resolve_tokenizer_path(jobs.ENCODING_RANKS)


@cache
def _ranks_and_encoder(ranks_file):
    return read_ranks(ranks_file), brute_force.tiktoken_encoder(ranks_file)


def _reference_token_counter(tokenizer_path):
    if tokenizer_path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.none() | tricky_text | assigned_text, max_size=5))
@settings(deadline=None, max_examples=300)
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(texts, pa.string()))
    flat_words = words.distinct.take(words.numbers).to_pylist()
    words_by_text = [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [regex.findall(SPLIT_PATTERN, text or "") for text in texts]


@given(text=tricky_text)
@settings(deadline=None, max_examples=300)
def test_encode_word_matches_tiktoken(ranks_file, text):
    ranks, encode = _ranks_and_encoder(ranks_file)
    words = regex.findall(SPLIT_PATTERN, text)
    assert [
        rank for word in words for rank in encode_word(word.encode(), ranks)
    ] == encode(text)


@pytest.mark.parametrize("frequent_words", [0, 40, 100_000])
def test_edge_case_encoding_matches_tiktoken_and_round_trips(
    spark, ranks_file, frequent_words
):
    encoded_df = with_token_ids(
        make_corpus(spark, edge_case_rows()), ranks_file, frequent_words
    )
    rows = with_decoded_bytes(encoded_df, ranks_file).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert row.token_ids == _ranks_and_encoder(ranks_file)[1](row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_unknown_ids_decode_to_null(spark, ranks_file):
    valid_id = read_ranks(ranks_file)[b"a"]
    id_arrays = [None, [], [valid_id, valid_id], [valid_id, None], [10**8], [-1]]
    df = make_df(spark, enumerate(id_arrays), "n int, token_ids array<int>")
    decoded = [
        row.decoded for row in with_decoded_bytes(df, ranks_file).orderBy("n").collect()
    ]
    assert decoded == [b"", b"", b"aa", None, None, None]


def test_invalid_utf8_is_tokenized_as_replacement_character(spark, ranks_file):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = make_corpus(spark, [(1, None)]).withColumn(
        "text", F.lit(b"a \xff b").cast("string")
    )
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    sanitized_text = "a \N{REPLACEMENT CHARACTER} b"
    tokenized_df = with_token_counts(with_token_ids(docs, ranks_file), tokenizer_path)
    expected = _ranks_and_encoder(ranks_file)[1](
        sanitized_text
    ), _reference_token_counter(tokenizer_path)(sanitized_text)
    assert tokenized_df.select("token_ids", "n_tokens").collect() == [expected]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference_tokenizer(spark, name):
    tokenizer_path = jobs.resolve_tokenizer_path(name)
    pair_rows = [(None, f"x{a}{b} {a}y {b}") for a in _FRAGMENTS for b in _FRAGMENTS]
    rows = with_token_counts(
        make_corpus(spark, edge_case_rows() + pair_rows), tokenizer_path, batch_bytes=50
    ).collect()
    assert len(rows) == len(edge_case_rows() + pair_rows)
    count_tokens = _reference_token_counter(tokenizer_path)
    assert [row.n_tokens for row in rows] == [
        count_tokens(row.text or "") for row in rows
    ]


def test_rejects_unsupported_tokenizer_format(spark, ranks_file):
    with pytest.raises(ValueError, match="json or .model"):
        with_token_counts(make_corpus(spark, []), ranks_file)


def test_bpe_round_trip_job_matches_tiktoken(
    spark, data_dir, sample_documents, ranks_file
):
    expected = []
    for row in sample_documents:
        token_ids = _ranks_and_encoder(ranks_file)[1](row["text"])
        digests = _sha256(",".join(map(str, token_ids))), _sha256(row["text"])
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert sorted(jobs.bpe_round_trip(spark, data_dir).collect()) == sorted(expected)


def test_token_counts_job_matches_reference_tokenizer(
    spark, data_dir, sample_documents
):
    count_tokens = _reference_token_counter(
        jobs.resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    )
    doc_counts = [
        (r["doc_id"], len(r["text"].encode()), count_tokens(r["text"]))
        for r in sample_documents
    ]
    expected = [(*row, row[2] > 1024) for row in sorted(doc_counts)]
    assert sorted(jobs.document_token_counts(spark, data_dir).collect()) == expected
