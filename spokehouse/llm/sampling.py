"""Size-limited sampling of labelled documents for classifier training."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.blocks import select_texts
from spokehouse.operators.rows import least_per_key
from spokehouse.session import materialized

_SKETCH_WORDS = 3


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, work_dir: str
) -> DataFrame:
    """Return ``(draw, text, label)`` for up to ``max_rows`` untruncated texts totalling at most ``max_bytes``.

    ``labels`` has columns ``doc_id`` and ``label``. Sampling is hash-based, so it doesn't depend on
    partitioning. Labels other than 0 and 1 are ignored, and conflicts resolve to 1. Texts are
    deduplicated by label and their three smallest word hashes, so that a model doesn't overfit to the
    vocabulary of a heavily duplicated document. The sample is materialised in ``work_dir``.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    word_hashes = F.array_distinct(
        F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    )
    candidates = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64(
                F.slice(F.sort_array(word_hashes), 1, _SKETCH_WORDS), "label"
            ).alias("sketch"),
            F.xxhash64("doc_id", "text").alias("draw"),
            "text",
            "label",
        )
    )
    sample = materialized(
        least_per_key(candidates, ["sketch"], ["draw"]).drop("sketch"), work_dir
    )
    sample = sample.filter(F.octet_length("text") <= max_bytes)
    sizes = (
        sample.select("draw", F.octet_length("text").alias("bytes"))
        .orderBy("draw")
        .take(max_rows)
    )
    cumulative_bytes = accumulate(row["bytes"] for row in sizes)
    selected_keys = [
        row["draw"] for row, total in zip(sizes, cumulative_bytes) if total <= max_bytes
    ]
    return (
        sample.filter(F.col("draw") <= selected_keys[-1])
        if selected_keys
        else sample.limit(0)
    )
