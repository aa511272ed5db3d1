"""Text quality classifier using a support vector machine with naive Bayes features (NBSVM).

N-gram indicators are scaled by their class log-count ratios (Wang and Manning, "Baselines and
Bigrams", 2012), and a linear hinge-loss model is fitted to them by dual coordinate descent (Hsieh et
al., 2008). Features are word n-grams and word-shape n-grams; the latter generalise to unseen vocabulary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    distinct_per_row,
    from_binary,
    hash_strings,
    ngram_hashes,
    offsets_to_row_indices,
    split_words,
    to_binary,
)
from spokehouse.llm.blocks import make_block_udf, sanitized_text
from spokehouse.llm.sampling import sample_labelled_texts
from spokehouse.session import work_folder

# Each n-gram family is hashed into its own range of feature indices. The last feature is the bias.
_NGRAM_SIZES = (1, 2)
_FAMILIES = 2 * len(_NGRAM_SIZES)
_FAMILY_BITS = 18
_BIAS = _FAMILIES << _FAMILY_BITS
# A word shape preserves punctuation and collapses each of these runs to one character.
_SHAPE_RUNS = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}
_SHAPE_LENGTHS = (4, 8, 16)
# Sigmoid slope that maps margins of -1 and +1 to scores of about 0.05 and 0.95.
_SCORE_SLOPE = 3.0
_MOST_EPOCHS, _TOLERANCE = 30, 0.1


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 48 << 20,
    cost: float = 1.0,
) -> np.ndarray:
    """Fit the weights used by ``score``. ``labels`` has columns ``doc_id`` and ``label`` (1 for good texts).

    Training runs on the driver, on at most ``max_rows`` texts and ``max_bytes`` selected by
    ``sample_labelled_texts``. ``cost`` trades off hinge loss against L2 regularisation. If either class
    has no examples, all weights are 0 and every text scores 0.5.
    """
    spark = docs.sparkSession
    with work_folder(spark) as work_dir:
        sample = sample_labelled_texts(docs, labels, max_rows, max_bytes, work_dir)
        features = make_block_udf(spark, _extract_packed_features, "binary")(
            "text"
        ).alias("features")
        examples = sample.select("draw", "label", features).toArrow().sort_by("draw")
    is_good = examples["label"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return np.zeros(_BIAS + 1, np.float32)

    feature_indices, offsets = from_binary(examples["features"], np.int32)
    ratios = log_count_ratios(
        feature_indices, np.repeat(is_good, np.diff(offsets)), _BIAS
    )
    rows = []
    for row_features in np.split(feature_indices, offsets[1:-1]):
        family = row_features >> _FAMILY_BITS
        values = ratios[row_features] / np.sqrt(np.bincount(family)[family])
        rows.append(
            (
                np.append(row_features, np.int32(_BIAS)),
                np.append(values, 1).astype(np.float32),
            )
        )
    weights = dual_coordinate_descent(
        rows, np.where(is_good, 1.0, -1.0), _BIAS + 1, cost
    )
    return (weights * np.append(ratios, 1)).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace the ``quality`` column with a score from 0 to 1, where 0.5 or more is classed as good.

    Rows are scored independently from their text, and other columns are preserved. A null or empty
    text is scored using only the bias term.
    """
    spark = docs.sparkSession
    broadcast_weights = spark.sparkContext.broadcast(weights)

    def compute_margins(texts: pa.Array) -> pa.Array:
        margin = np.full(len(texts), broadcast_weights.value[_BIAS], np.float64)
        for rows, features in _extract_features(texts):
            counts = np.bincount(rows, minlength=len(texts))
            margin += np.bincount(
                rows, broadcast_weights.value[features], len(texts)
            ) / np.sqrt(np.maximum(counts, 1))
        return pa.array(margin)

    margin = make_block_udf(spark, compute_margins, "double")(sanitized_text())
    return docs.withColumn("quality", 1 / (1 + F.exp(-_SCORE_SLOPE * margin)))


def log_count_ratios(
    features: np.ndarray, is_positive: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute the log ratio of each feature's frequency in positive versus negative examples.

    Smoothing is proportional to the class totals, so an unseen feature has a log ratio of 0
    regardless of class imbalance.
    """
    positive = np.bincount(features[is_positive], minlength=num_features)
    negative = np.bincount(features[~is_positive], minlength=num_features)
    totals = positive.sum() + 1, negative.sum() + 1
    smoothing = 1 / min(totals)
    return np.log(
        (positive / totals[0] + smoothing) / (negative / totals[1] + smoothing)
    )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    num_features: int,
    cost: float,
) -> np.ndarray:
    """Minimise ``||w||^2 / 2 + cost * hinge loss`` over sparse rows of (distinct feature indices, values)."""
    weights = np.zeros(num_features)
    duals = [0.0] * len(rows)
    squared_norms = [float(values @ values) for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MOST_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            features, values = rows[row]
            gradient = float(signed_labels[row] * (weights[features] @ values) - 1)
            dual = min(max(duals[row] - gradient / squared_norms[row], 0.0), cost)
            if dual != duals[row]:
                weights[features] += (dual - duals[row]) * signed_labels[row] * values
                duals[row], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct (row index, feature index) pairs of each n-gram family as parallel arrays."""
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.slots]
    shape_hashes = _shape_hashes(words.vocabulary)[words.slots]
    # Use a different shape hash when a word repeats the previous word.
    rows = offsets_to_row_indices(words.bounds)
    shape_hashes[1:] += (word_hashes[1:] == word_hashes[:-1]) & (rows[1:] == rows[:-1])
    families = (
        (tokens, size)
        for tokens in (word_hashes, shape_hashes)
        for size in _NGRAM_SIZES
    )
    for family, (tokens, size) in enumerate(families):
        ngrams, offsets = ngram_hashes(tokens, words.bounds, size)
        yield distinct_per_row(
            offsets_to_row_indices(offsets),
            ngrams >> (64 - _FAMILY_BITS) | family << _FAMILY_BITS,
        )


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    shapes = vocabulary
    for pattern, replacement in _SHAPE_RUNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    encoded = shapes.dictionary_encode()
    length_bucket = np.digitize(
        pc.utf8_length(vocabulary).to_numpy(), _SHAPE_LENGTHS
    ).astype(np.uint64)
    return (
        hash_strings(encoded.dictionary)[encoded.indices.to_numpy()] + 2 * length_bucket
    )


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    rows, features = map(np.concatenate, zip(*_extract_features(texts)))
    rows, features = distinct_per_row(rows, features)
    return to_binary(features, np.searchsorted(rows, np.arange(len(texts) + 1)))
