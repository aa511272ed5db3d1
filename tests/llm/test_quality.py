import random
from collections import Counter

import numpy as np
import pytest

from spokehouse.llm import quality_classifier, quality_rules, queries
from spokehouse.llm.quality_rules import ABSTAIN, BAD, GOOD
from tests.comparing import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    held_out_accuracy,
    sort_rows,
    make_labels_df,
    generate_prose,
    with_clashing_columns,
)


def generate_low_quality_text(seed):
    """Generate synthetic prose corrupted with pipes, hash marks or repeated words."""
    words = generate_prose(seed, 80).split()
    variants = [
        " | ".join(words),
        "### ".join(words),
        " ".join(word for word in words[:10] for _ in range(8)),
    ]
    return variants[seed % 3]


def reference_quality_metrics(doc_id, text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_dual_coordinate_descent_maximizes_margin():
    points = np.array([[2.0, 0.0], [0.0, 1.0], [5.0, 1.0], [1.0, 4.0]])
    rows = [(np.arange(2), point) for point in points]
    weights = quality_classifier.dual_coordinate_descent(
        rows, np.array([1, -1, 1, -1]), 2, cost=10
    )
    assert weights == pytest.approx([0.5, -1], abs=0.05)


def test_log_count_ratio_sign_matches_feature_class():
    features = np.array([0] * 90 + [1] * 10)
    is_positive = np.array([True] * 90 + [False] * 10)
    ratios = quality_classifier.log_count_ratios(features, is_positive, 3)
    assert ratios[0] > 2 and ratios[1] < -2 and ratios[2] == 0


def test_classifier_detects_unseen_low_quality_text_and_handles_edge_cases(spark):
    rows = [
        (
            seed,
            (
                generate_low_quality_text(seed)
                if seed % 4 == 0
                else generate_prose(seed, 80)
            ),
        )
        for seed in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(100, 300)] + [
        (None, 0),
        (1, 1),
        (5, 1),
        (4, None),
    ]
    docs_df = with_clashing_columns(make_docs_df(spark, EDGE_CASE_ROWS + rows))
    scored_df = quality_classifier.score(
        docs_df, quality_classifier.fit(docs_df, make_labels_df(spark, labels))
    )
    assert scored_df.columns == [*docs_df.columns, "quality"]
    scores = [(row.doc_id, row.quality) for row in scored_df.collect()]
    assert len(scores) == len(EDGE_CASE_ROWS + rows) and all(
        0 < score < 1 for _, score in scores
    )
    assert all(
        (score >= 0.5) == (doc_id % 4 != 0)
        for doc_id, score in scores
        if doc_id in range(300, 400)
    )


@pytest.mark.parametrize("rows", [[], [(1, "Some words"), (2, None)]])
def test_scores_default_to_half_when_a_class_is_missing(spark, rows):
    docs_df = make_docs_df(spark, rows)
    weights = quality_classifier.fit(docs_df, make_labels_df(spark, [(1, 0)]))
    assert [
        row.quality for row in quality_classifier.score(docs_df, weights).collect()
    ] == [0.5] * len(rows)


def test_classifier_accuracy_on_held_out_documents(spark, large_sample):
    scored_df = queries.quality_scores(spark, large_sample)
    bad_class_accuracy, good_class_accuracy = held_out_accuracy(
        scored_df, read_table(large_sample, "labels"), "quality"
    )
    assert bad_class_accuracy > 0.95 and good_class_accuracy > 0.99


def test_label_model_recovers_rule_accuracies():
    rng = random.Random(5)
    true_accuracies = [(0.99, 0.8), (0.95, 0.7), (0.9, 0.9), (0.6, 0.55)]
    pattern_counts = Counter()
    for label in rng.choices([GOOD, BAD], [0.75, 0.25], k=30_000):
        votes = [
            label if rng.random() < accuracy[label == BAD] else -label
            for accuracy in true_accuracies
        ]
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = quality_rules.fit_label_model(pattern_counts)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert np.array(model.accuracies) == pytest.approx(
        np.array(true_accuracies), abs=0.02
    )


def test_quality_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(2)
    half_repeated = " ".join(
        [*map(str, range(15)), *map(str, range(100, 130)), *map(str, range(15))]
    )
    rows = EDGE_CASE_ROWS + [
        (20, half_repeated),
        (21, generate_prose(1, 49)),
        (22, generate_prose(1, 50)),
        (23, "a a a"),
        (24, "a a a a"),
    ]
    rows += [
        (seed, "".join(rng.choices(["a ", "b\n", "c\t", "d\r\n", "#"], k=seed)))
        for seed in range(30, 90)
    ]
    scored_df = quality_rules.score_quality(
        with_clashing_columns(make_docs_df(spark, rows))
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert sort_rows(scored_df.select(columns).collect()) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )
    assert scored_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_unreliable_rule_is_outvoted(spark):
    texts = [
        generate_low_quality_text(seed) if seed % 4 == 0 else generate_prose(seed, 80)
        for seed in range(200)
    ]
    rows = [
        (seed, f"Home\n{text}\nHome" if seed % 5 == 0 else text)
        for seed, text in enumerate(texts)
    ]
    scored_rows = quality_rules.score_quality(make_docs_df(spark, rows)).collect()
    assert all(row.kept == (row.doc_id % 4 != 0) for row in scored_rows)
    assert any(row.kept and row.votes.repeated_lines == BAD for row in scored_rows)


def test_rules_agree_with_unseen_labels(spark, sample):
    kept_by_doc_id = {
        row.doc_id: row.kept
        for row in queries.quality_verdicts(spark, sample)
        .filter("NOT base_failed")
        .collect()
    }
    labels = [
        row for row in read_table(sample, "labels") if row["doc_id"] in kept_by_doc_id
    ]
    assert (
        np.mean([kept_by_doc_id[row["doc_id"]] == row["quality"] for row in labels])
        > 0.98
    )


def test_score_quality_returns_no_rows_for_empty_input(spark):
    assert quality_rules.score_quality(make_docs_df(spark, [])).collect() == []
