"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import random

import pyarrow as pa
import pytest

from spokehouse.llm import queries, toxicity
from spokehouse.llm.clause_grammar import (
    NEGATED,
    REPORTED,
    TARGETED,
    THREAT_WEIGHT,
    Grammar,
)
from tests.comparing import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    held_out_accuracy,
    make_labels_df,
    generate_prose,
    with_clashing_columns,
)


def run_match_clauses(*texts):
    return toxicity.match_clauses(
        pa.array(texts), toxicity.ToxicityModel(), Grammar()
    ).to_pylist()


@pytest.mark.parametrize(
    "text, weight, is_toxic",
    [
        ("What a stupid mistake.", 1, False),
        ("You are an IDIOT!", TARGETED, True),
        ("You stupid moron", 2 * TARGETED, True),
        ("You’re not an idiot.", TARGETED * NEGATED, False),
        ("It is not late and by now you look stupid", TARGETED, True),
        ("She said you are an idiot.", TARGETED * REPORTED, False),
        ('The word "idiot" is Greek.', REPORTED, False),
        ('"Nice" work, you moron', TARGETED, True),
        ("I will kill you.", TARGETED * THREAT_WEIGHT, True),
        ("I will never hurt you.", TARGETED * THREAT_WEIGHT * NEGATED, False),
        ("Then you kill the process.", 0, False),
        ("Thank you. Stupid weather, though", 1, False),
        ("No\nyou idiot", TARGETED, True),
    ],
)
def test_grammar_weights_terms_by_clause_context(text, weight, is_toxic):
    _, result, _ = run_match_clauses("He said not", text, "you")
    assert result["weight"] == pytest.approx(weight)
    assert (result["score"] >= queries.TOXIC_FROM) == is_toxic


def test_worst_clause_is_first_with_max_weight():
    (result,) = run_match_clauses("A stupid plan. You idiot! Fine. You moron!")
    assert (result["n_clauses"], result["n_words"], result["worst_clause"]) == (
        3,
        8,
        "You idiot!",
    )


def test_learns_insult_stems_in_unknown_language(spark):
    rng = random.Random(0)

    def generate_toxic_text(seed, suffixes):
        words = generate_prose(seed, 120).split()
        for suffix in rng.sample(suffixes, 3):
            words.insert(rng.randrange(len(words)), f"grrk{suffix}")
        return " ".join(words)

    rows = [
        (
            seed,
            (
                generate_toxic_text(seed, "abcdefgh")
                if seed % 8 == 0
                else generate_prose(seed, 120)
            ),
        )
        for seed in range(100, 300)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (5, 0),
        (5, 0),
        (2, 0),
    ]
    model = toxicity.fit(
        with_clashing_columns(make_docs_df(spark, EDGE_CASE_ROWS + rows)),
        make_labels_df(spark, labels),
    )
    docs_df = with_clashing_columns(
        make_docs_df(spark, [*EDGE_CASE_ROWS, (1000, generate_toxic_text(1000, "xyz"))])
    )
    scored_df = toxicity.score(docs_df, model)
    assert scored_df.columns == [*docs_df.columns, "toxicity"]
    scores = [(row.doc_id, row.toxicity.score) for row in scored_df.collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 < score < 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= queries.TOXIC_FROM] == [1000]


def test_empty_input_gives_default_model_and_no_scores(spark):
    assert (
        toxicity.fit(make_docs_df(spark, []), make_labels_df(spark, []))
        == toxicity.ToxicityModel()
    )
    assert toxicity.score(make_docs_df(spark, [])).collect() == []


def test_toxicity_accuracy_on_held_out_documents(spark, large_sample):
    scored_df = queries.toxicity_scores(spark, large_sample)
    clean_accuracy, toxic_accuracy = held_out_accuracy(
        scored_df, read_table(large_sample, "labels"), "toxic"
    )
    assert clean_accuracy > 0.99 and toxic_accuracy > 0.9
