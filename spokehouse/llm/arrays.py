"""Conversions between Arrow's ragged arrays and flat NumPy arrays, for use inside tasks.

A ragged array is represented by its flat values and its ``offsets``: the start of each row,
followed by the end of the last row.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``slots`` holds vocabulary indices and ``bounds`` holds row offsets."""

    vocabulary: pa.Array
    slots: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row as a double, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def distinct_per_row(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (row index, value) pairs. Values must be non-negative 32-bit integers."""
    pairs = np.sort(row_indices.astype(np.int64) << 32 | values.astype(np.int64))
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs.astype(np.int32)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into one binary value, which Spark transfers much faster than a list."""
    values = np.ascontiguousarray(values)
    if values.nbytes >= 2**31:
        raise OverflowError("A binary column holds less than 2 GB")
    byte_offsets = np.multiply(offsets, values.itemsize, dtype=np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and offsets; the inverse of ``to_binary``."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(column) + 1, 4 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, np.floor_divide(
        byte_offsets - byte_offsets[0], values.itemsize, dtype=np.int64
    )


def concat_by_indices(
    parts: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Concatenate the ``parts`` selected by each row's indices."""
    data, part_offsets = from_binary(parts.take(indices))
    return to_binary(data, part_offsets[offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, strings.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(strings),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's n-grams of length ``size``, returning the hashes and their row offsets."""
    num_windows = max(len(hashes) - size + 1, 0)
    ngrams = np.full(num_windows, size, np.uint64)
    for shift in range(size):
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams += hashes[shift : shift + num_windows]
    row_indices = offsets_to_row_indices(offsets)
    is_same_row = (
        row_indices[:num_windows] == row_indices[len(row_indices) - num_windows :]
    )
    return mix_hashes(ngrams[is_same_row]), lengths_to_offsets(
        np.maximum(np.diff(offsets) - size + 1, 0)
    )
