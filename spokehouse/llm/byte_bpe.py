"""Byte-level BPE: encode each distinct pre-token of a corpus once, and decode ids to bytes."""

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    TOKEN_DTYPE,
    TokenizedTexts,
    from_binary,
    concat_by_indices,
    to_binary,
    to_lists,
)
from spokehouse.llm.blocks import make_block_udf
from spokehouse.llm.vocabulary import encode_by_word

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3)
_SEGMENT_BATCH_SIZE = 20_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file, with a base64 token and its rank on each line."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, with ids packed as little-endian unsigned 32-bit integers.

    There are no special tokens. Null or empty text produces no ids, and duplicate rows are preserved.
    """
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold every single byte")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    return encode_by_word(
        docs, pre_tokens, lambda word: merge_bytes(word, broadcast_ranks.value)
    )


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's ``ids`` to bytes, adding or replacing the ``decoded`` column.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is broadcast to avoid a
    shuffle. Null ``ids`` decode to empty bytes, and unknown ids decode to U+FFFD.
    """
    spark = tokens.sparkSession
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_id) + 1
    broadcast_lookup = spark.sparkContext.broadcast(
        pa.array(
            [
                tokens_by_id.get(rank, "\ufffd".encode())
                for rank in range(unknown_id + 1)
            ]
        )
    )

    def decode_block(column: pa.Array) -> pa.Array:
        ids, offsets = from_binary(column, TOKEN_DTYPE)
        return concat_by_indices(
            broadcast_lookup.value, np.minimum(ids, unknown_id), offsets
        )

    return tokens.withColumn(
        "decoded",
        make_block_udf(spark, decode_block, "binary")(F.coalesce("ids", F.lit(b""))),
    )


def pre_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split each text into pre-tokens using ``SPLIT_PATTERN``.

    A space followed by non-whitespace always starts a match. Texts are first split into segments
    at those positions, so the regex runs only once per distinct segment.
    """
    data, offsets = from_binary(texts)
    boundaries = _find_segment_boundaries(data, offsets)
    segments = to_binary(data, boundaries).dictionary_encode()
    matches = _pretokenize_segments(segments.dictionary.cast(pa.string()))
    encoded = matches.flatten().dictionary_encode()
    segment_tokens = to_lists(encoded.indices, matches.offsets.to_numpy()).take(
        segments.indices
    )
    token_offsets = segment_tokens.offsets.to_numpy()[
        np.searchsorted(boundaries, offsets)
    ]
    return TokenizedTexts(
        encoded.dictionary, segment_tokens.flatten().to_numpy(), token_offsets
    )


def _find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_whitespace_lead = np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
    is_boundary[offsets] = True
    after_space = np.flatnonzero(data[:-1] == ord(" ")).astype(np.int32) + 1
    is_boundary[
        after_space[~(is_boundary[after_space] | is_whitespace_lead[data[after_space]])]
        - 1
    ] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


def _pretokenize_segments(segments: pa.Array) -> pa.ListArray:
    find_matches = regex.compile(SPLIT_PATTERN).findall
    starts = range(0, len(segments) + 1, _SEGMENT_BATCH_SIZE)
    batches = (
        segments.slice(start, _SEGMENT_BATCH_SIZE).to_pylist() for start in starts
    )
    return pa.concat_arrays(
        [pa.array(map(find_matches, batch), pa.list_(pa.string())) for batch in batches]
    )


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Merging stops when no adjacent pair has a rank. Candidate pairs are kept in a min-heap, so even
    a million-byte word takes only seconds.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Linked list of tokens indexed by start offset: each token's end (0 once absorbed) and its predecessor's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
