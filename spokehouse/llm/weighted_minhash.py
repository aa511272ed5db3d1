"""TF-IDF shingle vectors, consistent weighted sampling, and weighted Jaccard similarity.

``near_dedup`` applies these steps to one block or one cell at a time.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    hash_strings,
    mix_hashes,
    ngram_hashes,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    split_words,
)

# Weights are stored as float32, so allow for rounding error to keep pairs exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6
_SHINGLE_BATCH_SIZE = 256


class Shingles(NamedTuple):
    """Each text's distinct shingles, as indices into the block's sorted ``hashes``, and their term frequencies."""

    hashes: np.ndarray
    slots: np.ndarray
    frequencies: np.ndarray
    bounds: np.ndarray


def build_shingles(texts: pa.Array, size: int) -> Shingles:
    """Build shingles of ``size`` lowercased words. Shorter texts, including empty ones, yield a single shingle."""
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.slots]
    lengths = np.diff(words.bounds)
    padded = np.insert(
        word_hashes, np.repeat(words.bounds[1:], np.maximum(size - lengths, 0)), 0
    )
    ngrams, ngram_offsets = ngram_hashes(
        padded, lengths_to_offsets(np.maximum(lengths, size)), size
    )
    hashes, shingle_ids = np.unique(ngrams, return_inverse=True)
    pairs = np.sort(
        offsets_to_row_indices(ngram_offsets).astype(np.int64) << 32 | shingle_ids
    )
    pair_offsets = run_offsets(pairs)
    pairs = pairs[pair_offsets[:-1]]
    text_offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    return Shingles(hashes, pairs.astype(np.int32), np.diff(pair_offsets), text_offsets)


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The probability that two vectors collide on a sample equals their weighted Jaccard similarity.
    Random values are derived from each shingle's hash, so no shared lookup table is needed.
    """

    def __init__(self, bands: int, rows: int):
        self._bands, self._count = bands, bands * rows
        self._multipliers = (
            np.random.default_rng(0).integers(
                2**32, size=(5, self._count), dtype=np.uint32
            )
            | 1
        )

    def band_keys(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        salted_samples = mix_hashes(
            self.samples(hashes, weights) + np.arange(self._count, dtype=np.uint64)
        )
        return salted_samples.reshape(self._bands, -1).sum(axis=1).view(np.int64)

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected shingle and its quantized log weight."""
        columns = np.arange(self._count)
        min_log_a = np.full(self._count, np.inf)
        signature = np.zeros(self._count, np.uint64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            u1, u2, u3, u4, beta = (
                self._uniform(hashes[batch], stream_idx) for stream_idx in range(5)
            )
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            t = np.floor(np.log(weights[batch])[:, None] / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            min_rows = log_a.argmin(axis=0)
            batch_signature = mix_hashes(
                hashes[batch][min_rows]
                + t[min_rows, columns].astype(np.int64).view(np.uint64)
            )
            signature = np.where(
                log_a[min_rows, columns] < min_log_a, batch_signature, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[min_rows, columns])
        return signature

    def _uniform(self, hashes: np.ndarray, stream_idx: int) -> np.ndarray:
        """Return a pseudorandom value in the open interval (0, 1) for each shingle and sample."""
        seeds = mix_hashes(hashes + np.uint64(stream_idx)).astype(np.uint32) | 1
        bits = seeds[:, None] * self._multipliers[stream_idx] >> 9
        return (bits.view(np.int32).astype(np.float32) + 0.5) * np.float32(2.0**-23)


def find_spanning_edges(cell: pa.Table, threshold: float) -> pa.Table:
    """Return edges ``(node, other)`` that connect all similar pairs of ``right`` and ``left`` vectors.

    A pair is similar if it meets the threshold on ``weights`` or ``counts``. Only pairs that share an LSH
    band and are not already connected are compared, so a cell yields fewer edges than it has rows.
    """
    hashes, offsets = from_binary(cell["shingles"], np.uint64)
    weightings = [
        from_binary(cell[name], np.float32)[0] for name in ("weights", "counts")
    ]
    shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    bands = pc.list_flatten(cell["bands"]).to_numpy().reshape(len(cell), -1)
    total, shared = (
        np.stack([cell[name], cell[f"{name}_count"]]) for name in ("total", "shared")
    )
    is_pending = cell["right"].to_numpy().copy()
    component = np.arange(len(cell))
    row_weights = np.zeros(len(hashes), np.float32)
    edges = []

    def meets_threshold(
        row: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return (
            overlap
            >= (threshold - ROUNDING_TOLERANCE)
            * (total[:, [row]] + total[:, candidates] - overlap)
        ).any(axis=0)

    for row in np.flatnonzero(cell["left"].to_numpy()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (component != component[row]))
        candidates = candidates[
            meets_threshold(
                row, candidates, np.minimum(shared[:, [row]], shared[:, candidates])
            )
        ]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        row_slice = slice(offsets[row], offsets[row + 1])
        lengths = offsets[candidates + 1] - offsets[candidates]
        candidate_offsets = lengths_to_offsets(lengths)
        gather_idx = np.repeat(
            offsets[candidates] - candidate_offsets[:-1], lengths
        ) + np.arange(candidate_offsets[-1])
        candidate_shingles, overlap = shingle_ids[gather_idx], np.empty(
            (len(weightings), len(candidates))
        )
        for i, weights in enumerate(weightings):
            row_weights[shingle_ids[row_slice]] = weights[row_slice]
            overlap[i] = row_sums(
                np.minimum(row_weights[candidate_shingles], weights[gather_idx]),
                candidate_offsets,
            )
        row_weights[shingle_ids[row_slice]] = 0
        for candidate in candidates[meets_threshold(row, candidates, overlap)]:
            if component[candidate] != component[row]:
                component[component == component[candidate]] = component[row]
                edges.append((candidate, row))
    right, left = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"node": cell["node"].take(right), "other": cell["node"].take(left)}
    )
