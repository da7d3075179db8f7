"""Helpers for ragged arrays: strings or lists stored as a flat buffer plus start offsets."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class DictionaryEncodedPieces(NamedTuple):
    """Texts split into dictionary-encoded pieces.

    Text ``i`` consists of ``distinct[n]`` for ``n`` in ``numbers[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.StringArray
    numbers: np.ndarray
    offsets: np.ndarray


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating NULL as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the raw bytes of values between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_into_pieces(
    data: np.ndarray, split_points: np.ndarray, offsets: np.ndarray
) -> DictionaryEncodedPieces:
    """Split the output of ``flatten_bytes`` into dictionary-encoded pieces.

    ``split_points`` must be in ascending order and include all the text offsets.
    """
    encoded = to_binary_array(data, split_points).dictionary_encode()
    distinct = encoded.dictionary.view(pa.string())
    return DictionaryEncodedPieces(
        distinct, encoded.indices.to_numpy(), np.searchsorted(split_points, offsets)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_lengths(values: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating NULL as empty."""
    return pc.fill_null(pc.list_value_length(values), 0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the lengths, with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a boolean mask of run starts."""
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_texts(arrays: Iterable[pa.Array], batch_bytes: int) -> Iterator[pa.Array]:
    """Split texts into batches of at most ``batch_bytes``, preserving order.

    An oversized text gets its own batch.
    """
    for texts in arrays:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        yield from (
            texts[batch_slice] for batch_slice in slice_by_size(sizes, batch_bytes)
        )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit hashes. ``mix_hashes(a) + b`` hashes the pair (a, b)."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable argsort of 64-bit hashes, several times faster than a generic argsort.

    Sorting with the indices packed into the low bits leaves the hashes nearly sorted, which makes
    the final stable sort cheap.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers, byte-shuffling them first for a better compression ratio."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.tobytes()
    header = np.array([downcast.itemsize, len(downcast)], np.int64).tobytes()
    return header + pa.compress(byte_planes, "zstd", asbytes=True)


def decompress_ints(compressed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of ``compress_ints``."""
    itemsize, count = np.frombuffer(compressed, np.int64, 2).tolist()
    byte_planes = np.frombuffer(
        pa.decompress(compressed[16:], itemsize * count, "zstd"), np.uint8
    )
    return (
        byte_planes.reshape(itemsize, count)
        .T.ravel()
        .view(f"u{itemsize}")
        .astype(dtype)
    )


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode lists of non-negative integers as varints, with one binary value per list.

    Each byte holds seven data bits, and the high bit marks the last byte of an integer.
    """
    widths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >> shift > 0
    starts = lengths_to_offsets(widths)
    data = (np.repeat(values, widths) >> 7 * concat_ranges(0, widths) & 0x7F).astype(
        np.uint8
    )
    data[starts[1:] - 1] |= 0x80
    return to_binary_array(data, starts[offsets])


def from_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_varints`` into flat integer values and offsets."""
    data, offsets = flatten_bytes(encoded)
    starts = np.append(0, np.flatnonzero(data >= 0x80) + 1)
    shifted = (data & 0x7F) << 7 * concat_ranges(0, np.diff(starts))
    return np.diff(lengths_to_offsets(shifted)[starts]), np.searchsorted(
        starts, offsets
    )


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dictionary. Rows are large, so they are converted one at a time."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]
