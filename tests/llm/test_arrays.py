"""Tests for the ragged array helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm.arrays import (
    slice_by_size,
    to_binary_array,
    flatten_bytes,
    from_varints,
    argsort_hashes,
    to_list_array,
    compress_ints,
    to_varints,
    decompress_ints,
)

hashes = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1))


@given(st.lists(st.none() | st.text()), st.integers(0, 4))
@settings(deadline=None)
def test_sliced_array_bytes_round_trip(texts, start):
    data, offsets = flatten_bytes(pa.array(texts, pa.string())[start:])
    assert to_binary_array(data, offsets).to_pylist() == [
        (t or "").encode() for t in texts[start:]
    ]


@given(hashes)
@settings(deadline=None)
def test_int_compression_round_trip(values):
    assert (
        decompress_ints(compress_ints(np.array(values, np.uint64)), np.uint64).tolist()
        == values
    )


@given(hashes)
def test_argsort_hashes_matches_stable_sort(values):
    order = argsort_hashes(np.array(values, np.uint64))
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)


@given(st.lists(st.integers(0, 15)))
def test_slices_cover_input_and_only_single_items_exceed_size_limit(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in slice_by_size(np.array(sizes, int), 10)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(sum(chunk) <= 10 or len(chunk) == 1 for chunk in chunks)


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**31 - 1))))
@settings(deadline=None)
def test_varints_round_trip(values):
    list_array = pa.array(values, pa.list_(pa.int32()))
    encoded = to_varints(list_array.flatten().to_numpy(), list_array.offsets.to_numpy())
    assert to_list_array(*from_varints(encoded)).to_pylist() == values
