"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokehouse.llm.arrays import (
    TOKEN_DTYPE,
    lengths_to_offsets,
    from_binary,
    offsets_to_row_indices,
    split_words,
    to_binary,
)
from spokehouse.llm.blocks import block_bytes, iter_blocks
from spokehouse.llm.vocabulary import encode_by_word

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_SPACING_PROBE = " One,  two\tthree\n\nfour's 56 "


def pack_texts(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 1,
    docs_per_stream: int = 4096,
) -> DataFrame:
    """Tokenise and pack documents. A null or empty text yields one piece containing only ``eos_id``.

    Each partition leaves some sequences partially filled, so small partitions are coalesced to an
    average of ``docs_per_stream`` documents.
    """
    num_partitions = max(1, math.ceil(docs.count() / docs_per_stream))
    return pack(
        tokenize(docs, tokenizer_path).coalesce(num_partitions), capacity, eos_id
    )


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row using a local ``tokenizers`` file, without adding special tokens.

    Each distinct word is tokenised once, so the tokenizer must discard whitespace.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    per_word_ids = [
        token
        for word in _SPACING_PROBE.split()
        for token in _encode_text(tokenizer, word)
    ]
    if _encode_text(tokenizer, _SPACING_PROBE) != per_word_ids:
        raise ValueError(
            f"{tokenizer_path} encodes white space; use byte_bpe.encode for such vocabularies"
        )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return encode_by_word(
        docs,
        split_words,
        lambda word: _encode_text(broadcast_tokenizer.value, word.decode()),
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


class LevelPacker:
    """Online bin packer that avoids accumulating partially filled windows at any one fill level."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows_at: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a window and return ``(window, offset)``."""
        level = self._best_level(length)
        if level:
            window = self._windows_at[level].pop()
            self._counts[level] -= 1
        else:
            window, self._opened = self._opened, self._opened + 1
        if level + length < self._capacity:
            self._windows_at[level + length].append(window)
            self._counts[level + length] += 1
        return window, level

    def _best_level(self, length: int) -> int:
        """Return the fill level where adding the item minimises the sum of squared counts (highest on ties)."""
        max_level = self._capacity - length
        cost_delta = 2 * self._counts[length:] + 1
        cost_delta[max_level] = 0
        open_counts = self._counts[1 : max_level + 1]
        cost_delta[1:] = np.where(
            open_counts > 0, cost_delta[1:] + 1 - 2 * open_counts, cost_delta[0] + 1
        )
        return max_level - int(cost_delta[::-1].argmin())


def pack(tokens: DataFrame, capacity: int = 2048, eos_id: int = 1) -> DataFrame:
    """Pack ``(doc_id, ids)`` rows into sequences of at most ``capacity`` tokens, returning one row per piece.

    ``eos_id`` is appended to each document. Only documents longer than a sequence are split, into
    full sequences plus a remainder. The output columns are ``doc_id``, ``start``, ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. Sequence ids are unique but not consecutive.

    Each partition is packed independently in a single pass, so no shuffle is needed. Partitions are
    sorted so that task retries produce the same layout; sorting by descending remainder length
    leaves the least padding.

    Null or empty ids yield one piece containing only ``eos_id``. Duplicate rows are packed separately.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    ids_with_eos = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(_token_to_bytes(eos_id))
    )
    docs = tokens.select(
        F.col("doc_id").cast("long").alias("doc_id"), ids_with_eos.alias("ids")
    )
    remainder = F.octet_length("ids") % (capacity * TOKEN_DTYPE.itemsize)
    sorted_docs = docs.sortWithinPartitions(remainder.desc(), "doc_id", "ids")
    size = block_bytes(tokens.sparkSession)
    return sorted_docs.mapInArrow(
        lambda batches: _pack_stream(iter_blocks(batches, size, "ids"), capacity),
        _PIECES_SCHEMA,
    )


def _pack_stream(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    packer = LevelPacker(capacity)
    base_sequence_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, doc_offsets = from_binary(batch["ids"], TOKEN_DTYPE)
        doc_tokens = np.diff(doc_offsets)
        piece_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
        doc_indices = offsets_to_row_indices(piece_offsets)
        start = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
        length = np.minimum(doc_tokens[doc_indices] - start, capacity)
        window, offset = np.array(
            [packer.place(piece_length) for piece_length in length.tolist()]
        ).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": start,
                "length": length,
                "ids": to_binary(ids, lengths_to_offsets(length)),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": base_sequence_id + window,
                "offset": offset,
            }
        )


def build_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, ids)`` training sequences.

    ``ids`` is padded to ``capacity``, unless ``n_tokens`` is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded = F.rpad(
        ids,
        (padded_length * TOKEN_DTYPE.itemsize).cast("int"),
        F.lit(_token_to_bytes(pad_id)),
    )
    return grouped.select("sequence_id", "n_tokens", padded.alias("ids"))


def _token_to_bytes(token: int) -> bytes:
    return np.array(token, TOKEN_DTYPE).tobytes()
