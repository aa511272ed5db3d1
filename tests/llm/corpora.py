"""Small test corpora. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu är él".split()
_SHORT_WORDS = "the of and to in a is for on as".split()
# Column names that the operators use internally.
_CLASHING_COLUMNS = "block bucket key row score ids kept words line node count position text_hash n_words label size".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate a single line of sentences made of random synthetic words."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_SHORT_WORDS) if rng.random() < 0.3 else word
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + "." if rng.random() < 0.1 or i == num_words - 1 else word)
    return " ".join(words)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by synthetic ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, generate_prose(5, 80)),
    (5, generate_prose(5, 80)),
    (5, generate_prose(6, 70)),
    (None, generate_prose(7, 60)),
    (None, None),
    (6, generate_prose(5, 80).upper()),
    (
        -7,
        "Ünïcödé İß ΣΊΣΥΦΟΣ 漢字かな 🚲🚲 e\u0301 \u0301a\u00a0b\u2003c\u0085d\x1ce \x00 it's  \n\n we'll ",
    ),
    (2**63 - 1, "x" * 20_000),
    (-(2**63), "\n".join(generate_prose(seed, 100) for seed in range(100, 400))),
    (8, "### *** $$$ | < > & %\n### *** $$$ | < > & %\n"),
]


def make_docs_df(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {
        "odd.name": F.create_map(F.lit("a"), F.lit(1)),
        "lang": F.lit(None).cast("string"),
    }
    return docs.withColumns(
        {name: F.lit("other") for name in _CLASHING_COLUMNS} | extra_columns
    )


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def make_labels_df(
    spark: SparkSession, labels: list[tuple[int | None, int | None]]
) -> DataFrame:
    ids, values = zip(*labels) if labels else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(values, pa.int32())}
        )
    )


def held_out_accuracy(
    result: DataFrame, labels: list[dict], label_col: str
) -> tuple[float, float]:
    """Return per-class accuracy (recall) on the held-out rows for labels 0 and 1."""
    predictions = {
        row.doc_id: row.predicted for row in result.filter("held_out").collect()
    }
    pairs = np.array(
        [
            (row[label_col], predictions[row["doc_id"]])
            for row in labels
            if row["doc_id"] in predictions
        ]
    )
    return tuple(np.mean(pairs[pairs[:, 0] == label, 1] == label) for label in (0, 1))


def connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels
