"""Rule-based quality scoring with weak supervision, using built-in Spark functions.

Each rule votes good or bad on a document, or abstains. Expectation-maximisation estimates each
rule's accuracy from the agreement between rules across the corpus, without labels (Dawid and Skene,
1979). A document's score is its posterior probability of being good, so an unreliable rule can be
outvoted while a reliable one can still determine the result on its own.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.frames import let, text_or_empty
from spokehouse.operators.rows import with_columns_evaluated_once
from spokehouse.session import materialized

GOOD, ABSTAIN, BAD = 1, 0, -1
# Documents are counted per vote pattern, so at most 3 ** _MAX_RULES rows are collected to the driver.
_MAX_RULES = 10
# Prior for each rule: the number of pseudo-votes and their accuracy on good and bad documents.
_PRIOR_VOTES = 10
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.5
_MOST_ITERATIONS, _TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class Rule:
    """SQL predicates on the columns of ``compute_text_metrics``. The rule abstains if neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule("stutter", "n_echo_words < 0.05 * n_words", "n_echo_words > 0.2 * n_words"),
    Rule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 10 * n_words",
        "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    ),
    Rule(
        "letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.25 * word_chars",
    ),
    Rule("capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    Rule(
        "function_words",
        "n_short_words > 0.15 * n_words",
        "n_words >= 20 AND n_short_words < 0.08 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracies: tuple[tuple[float, float], ...]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def vote_log_odds(self) -> list[dict[int, float]]:
        """Return each rule's log-odds contribution per vote. Rules worse than chance contribute 0."""
        return [
            {
                GOOD: max(math.log(sensitivity / (1 - specificity)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - sensitivity) / specificity), 0.0),
            }
            for sensitivity, specificity in self.accuracies
        ]


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns plus ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``votes`` holds each rule's vote, and ``quality`` is the posterior probability that the document is
    good. ``base_failed`` is true if a text has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated phrases, so null and empty texts are never kept.
    ``kept`` is true for the remaining texts with a quality of at least ``threshold``.
    Duplicate rows get the same result, and each counts towards the model fit.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"Give between 1 and {_MAX_RULES} rules")
    votes = F.struct(*(rule.vote().alias(rule.name) for rule in rules))
    with_votes = materialized(compute_text_metrics(docs)).withColumn("votes", votes)
    pattern_counts = with_votes.groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(row["votes"]): row["count"] for row in sorted(pattern_counts)}
    )

    log_odds = F.lit(model.prior_log_odds())
    for rule, weights in zip(rules, model.vote_log_odds()):
        vote = F.col("votes")[rule.name]
        log_odds += (
            F.when(vote == GOOD, weights[GOOD])
            .when(vote == BAD, weights[BAD])
            .otherwise(0.0)
        )
    num_words = F.col("n_words")
    base_failed = (num_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * num_words
    )
    scored = with_votes.withColumns(
        {"quality": 1 / (1 + F.exp(-log_odds)), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def fit_label_model(pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count per vote pattern.

    A pattern is initialised as good unless any rule votes ``BAD``.
    """
    posteriors = {votes: 0.0 if BAD in votes else 1.0 for votes in pattern_counts}
    for _ in range(_MOST_ITERATIONS):
        good = {
            votes: count * posteriors[votes] for votes, count in pattern_counts.items()
        }
        bad = {votes: count - good[votes] for votes, count in pattern_counts.items()}
        accuracies = zip(
            _estimate_accuracies(good, GOOD, _PRIOR_ON_GOOD),
            _estimate_accuracies(bad, BAD, _PRIOR_ON_BAD),
        )
        model = LabelModel(
            (sum(good.values()) + 1) / (sum(pattern_counts.values()) + 2),
            tuple(accuracies),
        )
        prior, weights = model.prior_log_odds(), model.vote_log_odds()
        previous, posteriors = posteriors, {}
        for votes in pattern_counts:
            posteriors[votes] = 1 / (
                1
                + math.exp(
                    -prior - sum(weight[vote] for weight, vote in zip(weights, votes))
                )
            )
        if all(
            abs(posteriors[votes] - previous[votes]) < _TOLERANCE
            for votes in pattern_counts
        ):
            break
    return model


def _estimate_accuracies(
    pattern_counts: Mapping[tuple[int, ...], float], label: int, prior: float
) -> list[float]:
    """Return the smoothed fraction of each rule's votes that match ``label``, ignoring abstentions."""
    accuracies = []
    for votes in zip(*pattern_counts):
        vote_counts = [
            (vote, count)
            for vote, count in zip(votes, pattern_counts.values())
            if vote != ABSTAIN
        ]
        correct = sum(count for vote, count in vote_counts if vote == label)
        accuracies.append(
            (correct + _PRIOR_VOTES * prior)
            / (sum(count for _, count in vote_counts) + _PRIOR_VOTES)
        )
    return accuracies


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the rules, computed independently for each row.

    Words are delimited by ASCII whitespace, and blank lines are ignored.

    * ``n_words``, ``word_chars``, ``n_lines``: words, code points within words, and lines.
    * ``n_symbols``, ``n_capitals``, ``n_non_letters``: characters in ``#*$%&|<>``, capitals, and non-letters.
    * ``n_dup_lines``: lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once.
    * ``n_echo_words``: words equal to the previous word.
    * ``n_short_words``: words of two or three characters, a proxy for function words.
    """
    tokenized = with_columns_evaluated_once(
        docs.select("doc_id", text_or_empty().alias("text")),
        {
            "words": F.regexp_extract_all("text", F.lit(r"\S+"), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
            # Strip a-z and whitespace, which the regex counts never match, so they scan less text.
            "marks": F.regexp_replace("text", r"[a-z\s]+", ""),
        },
    )
    words = F.col("words")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_lines": F.size("lines"),
        "n_symbols": F.regexp_count("marks", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("marks", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("marks", F.lit(r"[^\p{L}\p{M}]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_phrases(words),
        "n_echo_words": F.size(
            F.filter(words, lambda word, pos: word == F.get(words, pos - 1))
        ),
        "n_short_words": F.size(
            F.filter(words, lambda word: F.length(word).isin(2, 3))
        ),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigram hashes are packed with their positions and sorted, so only the few candidates with
    matching hashes need a string comparison.
    """

    def hash_trigram(word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.hash(word, words[pos + 1], words[pos + 2]).cast("long"), 32
        ).bitwiseOR(pos)

    def resolve_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("text"),
            pos.alias("at"),
        )

    hashed = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), hash_trigram
    )
    candidates = _filter_duplicates_by_key(
        hashed, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, resolve_trigram), lambda trigram: trigram["text"]
    )
    covered_positions = F.transform(
        repeated["at"], lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates_by_key(values: Column, key) -> Column:
    """Return the values whose ``key`` occurs more than once. Values must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, pos: (key(value) == key(F.get(sorted_values, pos - 1)))
            | (key(value) == key(F.get(sorted_values, pos + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
