"""Language model scoring with prediction by partial matching (PPM) and a word-unigram baseline.

The model is Moffat's method C with symbol exclusion, pretrained on a subset of the corpus. Its
byte-context trie is a table with one row per context, and is never collected or broadcast. Each n-gram
(``gram``) is a full-length context plus the next byte, packed into an integer. Log probabilities are
computed once per distinct n-gram in the corpus, then summed per document within each block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    TokenizedTexts,
    from_binary,
    row_sums,
    concat_by_indices,
    split_words,
    to_binary,
)
from spokehouse.llm.blocks import (
    block_bytes,
    bucket_count,
    aggregate_corpus_counts,
    apply_per_block,
    iter_numbered_blocks,
    materialize_blocks,
    select_texts,
)
from spokehouse.llm.frames import let
from spokehouse.llm.vocabulary import (
    POSITIONS_SCHEMA,
    partition_vocabulary,
    to_single_list,
    positions_row,
    requested_words,
    read_positions,
)
from spokehouse.operators.rows import join_lookup
from spokehouse.session import materialized

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text marker.
START, END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256
_MAX_ORDER = 6
_UNIGRAM_SMOOTHING = 0.1
_BLOCKS_SCHEMA = (
    f"{POSITIONS_SCHEMA}, learned array<boolean>, train_texts long, train_words long, "
    "requests array<struct<bucket: int, keys: binary, counts: binary>>, grams array<long>, gram_counts array<int>"
)
_SCORES_SCHEMA = (
    "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
    "score double, bits_per_byte double"
)


def score(
    docs: DataFrame, learn_from: Column | None = None, order: int = 4
) -> DataFrame:
    """Score every row with models trained on the rows where ``learn_from`` is true (all rows by default).

    Each text is split into words, with A-Z lowercased, followed by an end marker. PPM reads each word's
    bytes plus one space and predicts from the previous ``order`` bytes. Returns ``doc_id`` and:

    * ``learned``: whether the row was used for training. A null condition is treated as false.
    * ``n_tokens``, ``n_known``: the token count (words plus end marker), and how many were seen in training.
    * ``train_tokens``: the total token count of the training rows.
    * ``base_score``: the unigram log10 probability with additive smoothing of 0.1.
    * ``score``, ``bits_per_byte``: the PPM log10 probability, and the code length per symbol.

    A null or empty text contains only the end marker. Duplicate rows are each used for training and
    scored. With no training data, every symbol costs eight bits.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    size = block_bytes(docs.sparkSession)
    is_train = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    count_ngrams = partial(
        _count_block_ngrams, size=size, buckets=bucket_count(docs, size), order=order
    )
    blocks = materialize_blocks(
        select_texts(docs, is_train.alias("learned")).mapInArrow(
            count_ngrams, _BLOCKS_SCHEMA
        )
    )

    word_totals = materialized(
        aggregate_corpus_counts(
            blocks.select("block", F.inline("requests")), requested_words
        )
    )
    distinct_words = (
        word_totals.select("bucket", "counted")
        .distinct()
        .agg(F.sum("counted"))
        .first()[0]
        or 0
    )
    num_texts, num_words = (
        total or 0
        for total in blocks.agg(F.sum("train_texts"), F.sum("train_words")).first()
    )

    counts = blocks.select(F.inline(F.arrays_zip("grams", "gram_counts"))).toDF(
        "gram", "count"
    )
    log_probs = compute_ngram_log_probs(
        materialized(counts.groupBy("gram").agg(F.sum("count").alias("count"))), order
    )
    block_ngrams = blocks.select("block", F.posexplode("grams").alias("slot", "gram"))
    block_log_probs = join_lookup(block_ngrams, materialized(log_probs), ["gram"]).drop(
        "gram"
    )

    def score_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        return _score_block(
            block,
            lookups,
            order,
            num_texts,
            num_texts + num_words,
            distinct_words + (num_texts > 0),
        )

    lookups = block_log_probs.unionByName(
        word_totals.drop("counted"), allowMissingColumns=True
    )
    pruned_blocks = blocks.withColumn("vocabulary", F.col("requests.keys")).drop(
        "requests", "grams", "gram_counts"
    )
    return apply_per_block(pruned_blocks, lookups, score_block, _SCORES_SCHEMA)


def compute_ngram_log_probs(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the ``log10`` probability of each distinct ``gram`` from its training ``count``, which may be 0."""
    context_window = Window.partitionBy(F.shiftright("gram", 8))
    total_with_escapes = F.sum("count").over(context_window) + F.count("*").over(
        context_window
    )
    seen = ngrams.filter("count > 0").select(
        "gram", F.log10(F.col("count") / total_with_escapes).alias("log10")
    )

    symbol = F.col("gram").bitwiseAND(_ALPHABET_SIZE - 1).cast("int")
    # A trie node id is its context bytes prefixed with a 1, so longer contexts have larger ids.
    nodes = [
        F.shiftright("gram", 8) % _ALPHABET_SIZE**length + _ALPHABET_SIZE**length
        for length in range(order + 1)
    ]
    ngram_nodes = ngrams.withColumn("node", F.explode(F.array(*nodes)))
    trie = (
        ngram_nodes.filter("count > 0")
        .groupBy("node", symbol.alias("symbol"))
        .agg(F.sum("count").alias("count"))
        .groupBy("node")
        .agg(F.collect_list(F.struct("symbol", "count")).alias("children"))
    )
    paths = (
        join_lookup(ngram_nodes.filter("count = 0"), trie, ["node"], "left")
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("node", "children")), asc=False).alias(
                "path"
            )
        )
    )
    return seen.union(
        paths.select(
            "gram", _log_prob_with_escapes(F.array_compact("path.children"), symbol)
        )
    )


def _log_prob_with_escapes(path: Column, symbol: Column) -> Column:
    """Compute a symbol's log10 probability, backing off from the longest known context until one contains it.

    A context's escape count is its number of candidate symbols. After an escape, those symbols are
    excluded from shorter contexts and from the final fallback, a uniform distribution over all bytes.
    """

    def make_state(prob: Column, found: Column, excluded: Column) -> Column:
        return F.struct(
            prob.alias("chance"), found.alias("found"), excluded.alias("excluded")
        )

    def sum_counts(children: Column) -> Column:
        return F.aggregate(
            children, F.lit(0.0), lambda acc, child: acc + child["count"]
        )

    def visit_context(state: Column, children: Column) -> Column:
        def update_state(candidates: Column) -> Column:
            count = sum_counts(
                F.filter(candidates, lambda child: child["symbol"] == symbol)
            )
            escapes = F.size(candidates)
            prob = F.try_divide(
                F.when(count > 0, count).otherwise(escapes),
                sum_counts(candidates) + escapes,
            )
            return make_state(
                state["chance"] * F.coalesce(prob, F.lit(1.0)),
                count > 0,
                children["symbol"],
            )

        candidates = F.filter(
            children,
            lambda child: ~F.array_contains(state["excluded"], child["symbol"]),
        )
        return F.when(state["found"], state).otherwise(let(candidates, update_state))

    def finish(state: Column) -> Column:
        return F.log10(
            state["chance"]
            / F.when(state["found"], 1).otherwise(
                _ALPHABET_SIZE - F.size(state["excluded"])
            )
        )

    return F.aggregate(
        path,
        make_state(F.lit(1.0), F.lit(False), F.array().cast("array<int>")),
        visit_context,
        finish,
    )


def _extract_ngrams(
    words: TokenizedTexts, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-grams, the n-gram index at each position, and the text offsets.

    Positions between two texts get a sentinel index one past the last n-gram.
    """
    spaced = pc.binary_join_element_wise(words.vocabulary, b" ", b"")
    texts = pc.binary_join_element_wise(
        START * order, concat_by_indices(spaced, words.slots, words.bounds), END, b""
    )
    data, offsets = from_binary(texts)
    padded = np.append(data, np.frombuffer(START * 7, np.uint8))
    windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
    encoded = pa.array(windows >> np.uint64(8 * (7 - order))).dictionary_encode()
    distinct = encoded.dictionary.to_numpy().astype(np.int64)
    is_ngram = distinct % _ALPHABET_SIZE != START[0]
    ngrams = np.sort(distinct[is_ngram])
    indices = np.where(is_ngram, np.searchsorted(ngrams, distinct), len(ngrams)).astype(
        np.int32
    )
    return ngrams, pa.array(indices).take(encoded.indices).to_numpy(), offsets


def _count_block_ngrams(
    batches: Iterator[pa.RecordBatch], size: int, buckets: int, order: int
) -> Iterator[pa.RecordBatch]:
    for block_id, block in iter_numbered_blocks(batches, size):
        is_train = block["learned"].to_numpy(zero_copy_only=False)
        words, requests, request_offsets = partition_vocabulary(
            split_words(pc.ascii_lower(block["text"])), buckets
        )
        word_counts = _training_counts(
            words.slots, words.bounds, is_train, len(words.vocabulary)
        )
        requests["counts"] = to_binary(word_counts, request_offsets)
        ngrams, indices, offsets = _extract_ngrams(words, order)
        summary = {
            "learned": to_single_list(block["learned"]),
            "train_texts": pa.array([int(is_train.sum())]),
            "train_words": pa.array([int(word_counts.sum())]),
            "requests": to_single_list(pa.record_batch(requests).to_struct_array()),
            "grams": to_single_list(ngrams),
            "gram_counts": to_single_list(
                _training_counts(indices, offsets, is_train, len(ngrams))
            ),
        }
        yield pa.record_batch(positions_row(block_id, block["doc_id"], words) | summary)


def _training_counts(
    indices: np.ndarray, offsets: np.ndarray, is_train: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.bincount(
        indices[np.repeat(is_train, np.diff(offsets))], minlength=num_bins
    )[:num_bins].astype(np.int32)


def _score_block(
    block: pa.Table,
    lookups: pa.Table,
    order: int,
    train_texts: int,
    train_tokens: int,
    distinct_tokens: int,
) -> pa.Table:
    doc_ids, word_indices, word_offsets = read_positions(block)
    words = TokenizedTexts(
        requested_words(block["vocabulary"][0].values), word_indices, word_offsets
    )

    counts, _ = from_binary(
        lookups.select(["bucket", "totals"]).drop_null().sort_by("bucket")["totals"],
        np.int64,
    )
    smoothed_total = train_tokens + _UNIGRAM_SMOOTHING * (distinct_tokens + 1)
    token_log_probs = np.log10(
        (np.append(counts, train_texts) + _UNIGRAM_SMOOTHING) / smoothed_total
    )

    ngrams, ngram_indices, ngram_offsets = _extract_ngrams(words, order)
    ngram_lookup = lookups.select(["slot", "log10"]).drop_null()
    log_probs = np.zeros(len(ngrams) + 1)
    log_probs[ngram_lookup["slot"].to_numpy()] = ngram_lookup["log10"].to_numpy()
    scores = row_sums(pa.array(log_probs).take(ngram_indices).to_numpy(), ngram_offsets)
    return pa.table(
        {
            "doc_id": doc_ids,
            "learned": block["learned"][0].values,
            "n_tokens": np.diff(word_offsets).astype(np.int64) + 1,
            "n_known": row_sums((counts > 0)[word_indices], word_offsets).astype(
                np.int64
            )
            + (train_texts > 0),
            "train_tokens": pa.repeat(train_tokens, len(doc_ids)),
            "base_score": row_sums(token_log_probs[word_indices], word_offsets)
            + token_log_probs[-1],
            "score": scores,
            "bits_per_byte": -scores * np.log2(10) / (np.diff(ngram_offsets) - order),
        }
    )
