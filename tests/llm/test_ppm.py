import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spokehouse.llm import ppm
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_prose,
    with_clashing_columns,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def grams(text, order):
    data = (
        ppm.START * order
        + b"".join(word + b" " for word in tokenize(text)[:-1])
        + ppm.END
    )
    return Counter((data[i - order : i], data[i]) for i in range(order, len(data)))


def probability(trie, context, symbol):
    escape_prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        candidates = {
            byte: count
            for byte, count in trie[context[start:]].items()
            if byte not in excluded
        }
        if symbol in candidates:
            return (
                escape_prob
                * candidates[symbol]
                / (sum(candidates.values()) + len(candidates))
            )
        if candidates:
            escape_prob *= len(candidates) / (
                sum(candidates.values()) + len(candidates)
            )
            excluded |= candidates.keys()
    return escape_prob / (256 - len(excluded))


def reference_ppm_scores(rows, is_training_doc, order):
    train_texts = [text for doc_id, text in rows if is_training_doc(doc_id)]
    trie = defaultdict(Counter)
    for text in train_texts:
        for (context, symbol), count in grams(text, order).items():
            for start in range(order + 1):
                trie[context[start:]][symbol] += count
    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    for doc_id, text in rows:
        doc_ngrams, smoothed_total = grams(text, order), token_counts.total() + 0.1 * (
            len(token_counts) + 1
        )
        score = sum(
            count * math.log10(probability(trie, *ngram))
            for ngram, count in doc_ngrams.items()
        )
        yield {
            "doc_id": doc_id,
            "learned": is_training_doc(doc_id),
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in token_counts for token in tokenize(text)),
            "train_tokens": token_counts.total(),
            "base_score": sum(
                math.log10((token_counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
            "score": score,
            "bits_per_byte": -score * math.log2(10) / doc_ngrams.total(),
        }


@pytest.mark.parametrize("order", [0, 4, 6])
def test_scores_match_in_memory_reference(cramped_spark, order):
    rows = EDGE_CASE_ROWS + [
        (seed, generate_prose(seed, 150)) for seed in range(20, 45)
    ]
    docs_df = with_clashing_columns(make_docs_df(cramped_spark, rows))
    scored_df = ppm.score(docs_df, F.pmod("doc_id", 3) != 2, order)
    assert_same_rows(
        scored_df,
        list(
            reference_ppm_scores(
                rows, lambda doc_id: doc_id is not None and doc_id % 3 != 2, order
            )
        ),
    )


def test_probabilities_sum_to_one_per_context(spark):
    train_ngrams = grams(generate_prose(1, 500), 2)
    observed_counts = {
        int.from_bytes(context + bytes([byte])): count
        for (context, byte), count in train_ngrams.items()
    }
    contexts = [int.from_bytes(context) for context in (b"e ", b"qa", b"qq")]
    counts = {
        context << 8 | byte: 0 for context in contexts for byte in range(256)
    } | observed_counts
    log_probs = dict(
        ppm.compute_ngram_log_probs(
            spark.createDataFrame(counts.items(), "gram long, count long"), 2
        ).collect()
    )
    for context in contexts:
        assert sum(
            10 ** log_probs[context << 8 | byte] for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "Some words")]])
def test_empty_training_set_gives_eight_bits_per_byte(spark, rows):
    scored_rows = ppm.score(make_docs_df(spark, rows), F.lit(False)).collect()
    assert [
        (row.n_known, row.base_score, row.bits_per_byte) for row in scored_rows
    ] == [(0, 0, pytest.approx(8))] * len(rows)
