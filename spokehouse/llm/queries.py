"""Predefined queries that run the text operators on a directory containing ``documents`` and ``labels``.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
Models are trained on all but one fold, which is marked ``held_out`` for evaluation.
"""

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import (
    byte_bpe,
    exact_dedup,
    license_scan,
    near_dedup,
    packing,
    ppm,
    quality_classifier,
    quality_rules,
    toxicity,
)
from spokehouse.llm.arrays import TOKEN_DTYPE

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
# Minimum scores for classifying a text as toxic and as good quality.
TOXIC_FROM, GOOD_FROM = 0.3, 0.5
# (held-out fold, number of folds) for each model.
_TOXICITY_FOLD = (2, 4)
_QUALITY_FOLD = (1, 3)
_LANGUAGE_MODEL_FOLD = (0, 10)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.fit(
        documents(spark, data_dir),
        _training_labels(spark, data_dir, "toxic", _TOXICITY_FOLD),
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> np.ndarray:
    labels = _training_labels(spark, data_dir, "quality", _QUALITY_FOLD)
    return quality_classifier.fit(documents(spark, data_dir), labels)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: tuple[int, int]
) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~_in_fold(*held_out)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(
    scored: DataFrame,
    score_col: str,
    threshold: float,
    held_out: tuple[int, int],
    *extra_cols: str,
) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _in_fold(*held_out).alias("held_out"),
        F.col(score_col).alias("score"),
        predicted,
        *extra_cols,
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, weighted similarity threshold 0.8)."""
    return near_dedup.find_near_duplicates(documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    return byte_bpe.decode(
        byte_bpe.encode(documents(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and a checksum of its ids."""
    path = tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return packing.pack_texts(documents(spark, data_dir), path).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known licence names and notices in each document."""
    return license_scan.scan(documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a PPM model of the corpus and a unigram baseline."""
    scored = ppm.score(
        documents(spark, data_dir), learn_from=~_in_fold(*_LANGUAGE_MODEL_FOLD)
    )
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its highest-scoring clause."""
    scored = toxicity.score(
        documents(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    detail_cols = "toxicity.n_clauses", "toxicity.worst_clause"
    return _select_predictions(
        scored, "toxicity.score", TOXIC_FROM, _TOXICITY_FOLD, *detail_cols
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id in its group of exact duplicates, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(documents(spark, data_dir), keep="largest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels."""
    scored = quality_classifier.score(
        documents(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, "quality", GOOD_FROM, _QUALITY_FOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules whose accuracies are estimated without labels."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_rules.score_quality(documents(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )
