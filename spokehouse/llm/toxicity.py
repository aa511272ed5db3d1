"""Toxicity scoring based on clause matching with a weighted finite-state grammar.

``clause_grammar`` weights insults and threats by whether they are targeted, negated or reported
speech. Labelled data is used to extend its insult lexicon and to fit the logistic regression that
maps a document's matched clauses to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    distinct_per_row,
    offsets_to_row_indices,
    run_offsets,
    split_words,
)
from spokehouse.llm.blocks import (
    block_bytes,
    make_block_udf,
    iter_blocks,
    sanitized_text,
)
from spokehouse.llm.clause_grammar import (
    CLASS_WORDS,
    INSULT,
    QUOTE,
    UNQUOTE,
    VIOLENCE,
    WORD,
    Grammar,
)
from spokehouse.llm.sampling import sample_labelled_texts
from spokehouse.session import materialized, work_folder

# Punctuation to trim from words, and regexes for quotation marks and clause terminators.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿–—‘’“”„…"
_QUOTES = '["«»“”„]'
_CLAUSE_END = r"[.!?;…]\PL*$"
_STEM_LENGTHS = range(3, 9)
# Toxic-to-clean frequency ratios needed to enter the lexicon and to get the full weight of a built-in insult.
_LEAST_RATIO, _FULL_RATIO = 5.0, 100.0
_MATCH = "struct<score: double, weight: double, n_words: long, n_clauses: long, worst_clause: string>"
_CURVE_RIDGE, _CURVE_STEPS = 0.2, 500


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult words and stems with strengths up to 1, and coefficients for ``_regression_features``.
    The defaults work without training: a single targeted insult or threat makes a text toxic.
    """

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = (-4.0, 4.0, 0.0)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 128 << 20,
    max_entries: int = 20_000,
) -> ToxicityModel:
    """Fit a model from ``labels``, which has the columns ``doc_id`` and ``label`` (1 for toxic).

    Training uses ``sample_labelled_texts``, capped at ``max_rows`` texts and ``max_bytes``. The
    lexicon keeps the ``max_entries`` most discriminative words and stems. Returns the default model
    unless the sample contains both classes.
    """
    spark = docs.sparkSession
    with work_folder(spark) as work_dir:
        sample_df = sample_labelled_texts(docs, labels, max_rows, max_bytes, work_dir)
        count_words = partial(_count_words, size=block_bytes(spark))
        block_counts_df = sample_df.mapInArrow(
            count_words, "word string, toxic long, clean long"
        )
        sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        word_counts_df = materialized(
            block_counts_df.groupBy("word").agg(*sum_exprs), work_dir
        )
        toxic_total, clean_total = word_counts_df.agg(*sum_exprs).first()
        if not toxic_total or not clean_total:
            return ToxicityModel()
        model = _learn_lexicon(word_counts_df, clean_total / toxic_total, max_entries)
        scored_df = score(sample_df, model).select(
            "draw", "label", "toxicity.weight", "toxicity.n_words"
        )
        examples = scored_df.toArrow().sort_by("draw")
    features = _regression_features(
        examples["weight"].to_numpy(), examples["n_words"].to_numpy()
    )
    return replace(
        model,
        curve=_fit_logistic_regression(
            features, examples["label"].to_numpy(), np.array(model.curve)
        ),
    )


def score(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add or replace the struct column ``toxicity``.

    The struct contains ``score`` (0 to 1), the total ``weight`` of the ``n_clauses`` matched clauses,
    the word count ``n_words``, and the highest-weighted clause ``worst_clause`` (the first on a tie).
    Clauses end at ``.!?;`` and at line breaks. Rows are scored independently and other columns are
    preserved. Null and empty texts score like any text without a match and have a null ``worst_clause``.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(vars(model or ToxicityModel()))
    grammar = Grammar()
    match_udf = make_block_udf(
        spark,
        lambda texts: match_clauses(texts, ToxicityModel(**model_bc.value), grammar),
        _MATCH,
    )
    return docs.withColumn("toxicity", match_udf(sanitized_text()))


def match_clauses(
    texts: pa.Array, model: ToxicityModel, grammar: Grammar
) -> pa.StructArray:
    """Score one block of texts. Clauses with no insult or violence term cannot match and are skipped."""
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    text_offsets = words.bounds[lines.offsets.to_numpy()]
    classes, strengths = _classify_words(_normalize_words(words.vocabulary), model)

    is_boundary = np.append(True, _matches(words.vocabulary, _CLAUSE_END)[words.slots])
    is_boundary[words.bounds] = True
    clause_offsets = np.flatnonzero(is_boundary)
    hostile_positions = np.flatnonzero(
        np.isin(classes, (INSULT, VIOLENCE))[words.slots]
    )
    clause_indices = (
        np.searchsorted(clause_offsets, hostile_positions, side="right") - 1
    )
    clause_indices = clause_indices[run_offsets(clause_indices)[:-1]]
    text_indices = (
        np.searchsorted(text_offsets, clause_offsets[clause_indices], side="right") - 1
    )

    opens_quote = _matches(words.vocabulary, f"^{_QUOTES}")
    closes_quote = _matches(words.vocabulary, rf".{_QUOTES}\PL*$")
    word_attributes = (
        classes.tolist(),
        strengths.tolist(),
        opens_quote.tolist(),
        closes_quote.tolist(),
    )
    weight = np.zeros(len(texts))
    n_clauses = np.zeros(len(texts), np.int64)
    worst_by_text = {}
    for clause_idx, text_idx in zip(clause_indices.tolist(), text_indices.tolist()):
        word_ids = words.slots[
            clause_offsets[clause_idx] : clause_offsets[clause_idx + 1]
        ]
        if clause_weight := grammar.weigh(
            _iter_symbols(word_ids.tolist(), *word_attributes)
        ):
            weight[text_idx] += clause_weight
            n_clauses[text_idx] += 1
            if (
                text_idx not in worst_by_text
                or clause_weight > worst_by_text[text_idx][0]
            ):
                worst_by_text[text_idx] = clause_weight, word_ids

    worst_clauses = {
        i: " ".join(words.vocabulary.take(ids).to_pylist())
        for i, (_, ids) in worst_by_text.items()
    }
    n_words = np.diff(text_offsets).astype(np.int64)
    columns = {
        "score": _logistic(
            (_regression_features(weight, n_words) * model.curve).sum(axis=1)
        ),
        "weight": weight,
        "n_words": n_words,
        "n_clauses": n_clauses,
        "worst_clause": pa.array(
            map(worst_clauses.get, range(len(texts))), pa.string()
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _iter_symbols(
    word_ids: list[int],
    classes: list[int],
    strengths: list[float],
    opens_quote: list[bool],
    closes_quote: list[bool],
) -> Iterator[tuple[int, float]]:
    for word_id in word_ids:
        if opens_quote[word_id]:
            yield QUOTE, 0.0
        yield classes[word_id], strengths[word_id]
        if closes_quote[word_id]:
            yield UNQUOTE, 0.0


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring(
        pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION), "’", "'"
    )


def _matches(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _classify_words(
    words: pa.Array, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's class and strength. Built-in grammar classes take precedence over learned entries."""
    builtin_classes = {
        word: symbol
        for symbol, class_words in CLASS_WORDS.items()
        for word in class_words.split()
    }
    classes = _lookup_values(words, builtin_classes).astype(np.int8)
    strengths = _lookup_values(words, model.words)
    for length in sorted({len(stem) for stem in model.stems}):
        strengths = np.maximum(
            strengths,
            _lookup_values(pc.utf8_slice_codeunits(words, 0, length), model.stems),
        )
    is_learned = (classes == WORD) & (strengths > 0)
    return np.where(is_learned, INSULT, classes), np.where(is_learned, strengths, 1.0)


def _lookup_values(words: pa.Array, entries: dict[str, float]) -> np.ndarray:
    """Look up each word in ``entries``, defaulting to 0."""
    indices = pc.index_in(words, pa.array(entries.keys(), pa.string())).fill_null(
        len(entries)
    )
    return np.array([*entries.values(), 0.0])[indices.to_numpy()]


def _count_words(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in toxic and in clean texts, per block."""
    for block in iter_blocks(batches, size):
        words = split_words(block["text"])
        normalized = _normalize_words(words.vocabulary).dictionary_encode()
        rows, word_ids = distinct_per_row(
            offsets_to_row_indices(words.bounds),
            normalized.indices.to_numpy()[words.slots],
        )
        is_toxic, vocab_size = block["label"].to_numpy()[rows] == 1, len(
            normalized.dictionary
        )
        toxic_counts, clean_counts = (
            np.bincount(word_ids[mask], minlength=vocab_size)
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {
                "word": normalized.dictionary,
                "toxic": toxic_counts,
                "clean": clean_counts,
            }
        )


def _learn_lexicon(
    counts_df: DataFrame, clean_per_toxic: float, max_entries: int
) -> ToxicityModel:
    """Select words and stems overrepresented in toxic texts, with a two-standard-deviation margin on the counts."""
    prefixes = [
        F.when(F.length("word") >= length, F.substring("word", 1, length))
        for length in _STEM_LENGTHS
    ]
    stems_df = (
        counts_df.withColumn(
            "word", F.explode(F.array_compact(F.array(*prefixes)))
        ).groupBy("word")
        # Exclude a stem's most frequent word from its toxic count, or "stu" would be learned from "stupid".
        .agg(
            (F.sum("toxic") - F.max("toxic")).alias("toxic"),
            F.sum("clean").alias("clean"),
        )
    )
    entries_df = counts_df.withColumn("is_stem", F.lit(False)).unionByName(
        stems_df.withColumn("is_stem", F.lit(True))
    )
    ratio = (
        clean_per_toxic
        * _confidence_bound(F.col("toxic"), -2)
        / (_confidence_bound(F.col("clean"), 2) + 1)
    )
    candidates_df = entries_df.withColumn("ratio", ratio).filter(
        (F.col("ratio") >= _LEAST_RATIO) & (F.col("word") != "")
    )
    top_entries = candidates_df.orderBy(F.desc("ratio"), "word", "is_stem").take(
        max_entries
    )

    def compute_strengths(is_stem: bool) -> dict[str, float]:
        return {
            row.word: min(math.log(row.ratio, _FULL_RATIO), 1.0)
            for row in top_entries
            if row.is_stem == is_stem
        }

    return ToxicityModel(words=compute_strengths(False), stems=compute_strengths(True))


def _confidence_bound(count: Column, z_score: float) -> Column:
    return count + z_score * F.sqrt(count)


def _regression_features(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log-scaled match weight, and log-scaled weight per 100 words."""
    return np.column_stack(
        [
            np.ones(len(weight)),
            np.log1p(weight),
            np.log1p(100 * weight / np.maximum(n_words, 100)),
        ]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards ``prior``, using damped Newton steps."""
    coefficients = prior.copy()
    ridge = _CURVE_RIDGE * np.eye(len(prior))
    for _ in range(_CURVE_STEPS):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (probs - labels) + ridge @ (coefficients - prior)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + ridge, gradient
        )
        coefficients -= step / (1 + np.linalg.norm(step))
        if np.abs(step).max() < 1e-8:
            break
    return tuple(coefficients.tolist())
