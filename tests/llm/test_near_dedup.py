import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from spokehouse.llm.arrays import mix_hashes
from spokehouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from spokehouse.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    connected_components,
    replace_random_words,
    make_docs_df,
    sort_rows,
    generate_prose,
    with_clashing_columns,
)


def reference_near_dedup(rows):
    texts = sorted({text or "" for _, text in rows})
    tokenized = [
        [word.decode().lower() for word in text.encode().split()] for text in texts
    ]
    counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    doc_freq = Counter(shingle for shingles in counts for shingle in shingles)
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    total_weights = [
        sum(count * idf[shingle] for shingle, count in shingles.items())
        for shingles in counts
    ]

    def are_near_duplicates(a, b):
        overlap = sum(
            min(counts[a][key], counts[b][key]) * idf[key]
            for key in counts[a].keys() & counts[b].keys()
        )
        similar_by_counts = (counts[a] & counts[b]).total() >= 0.8 * (
            counts[a] | counts[b]
        ).total()
        return similar_by_counts or overlap >= 0.8 * (
            total_weights[a] + total_weights[b] - overlap
        )

    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if are_near_duplicates(*pair)
    ]
    cluster_by_text = dict(zip(texts, connected_components(len(texts), edges)))
    ids_by_cluster = defaultdict(list)
    for doc_id, text in rows:
        ids_by_cluster[cluster_by_text[text or ""]].append(doc_id)
    for ids in ids_by_cluster.values():
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, min_id, len(ids), i == ids.index(min_id))
            for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("size", [3, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(bands=4000, rows=1)
    hashes = mix_hashes(np.arange(1, size + 1, dtype=np.uint64))
    weights_a = rng.uniform(0.5, 30, size).astype(np.float32)
    weights_b = (weights_a * rng.uniform(0.3, 2, size)).astype(np.float32)
    collision_rate = np.mean(
        sampler.samples(hashes, weights_a) == sampler.samples(hashes, weights_b)
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.03,
    )


def test_clusters_match_all_pairs_reference(cramped_spark):
    variants = [
        replace_random_words(generate_prose(1, 200), seed, seed % 7)
        for seed in range(60)
    ]
    edit_chain = [generate_prose(2, 200)]
    for seed in range(25):
        edit_chain.append(
            replace_random_words(edit_chain[-1], seed, 2 if seed != 12 else 9)
        )
    shared_prefix_texts = [
        f"{generate_prose(3, 100)} {generate_prose(seed, 60)}"
        for seed in range(500, 510)
    ]
    short_texts = [
        "Two words",
        "two  WORDS",
        "two words more",
        "words two",
        " ".join([generate_prose(4, 30)] * 2),
        generate_prose(4, 30),
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate(variants + edit_chain + shared_prefix_texts + short_texts, 100)
    )
    expected = list(reference_near_dedup(rows))
    assert {size for _, _, size, _ in expected} > {1, 2, 13}
    actual = find_near_duplicates(
        with_clashing_columns(make_docs_df(cramped_spark, rows))
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_finds_all_near_duplicates_in_large_cluster(spark):
    text = generate_prose(1, 200)
    rows = list(
        enumerate(
            [
                text,
                *(replace_random_words(text, seed, 4) for seed in range(300)),
                replace_random_words(text, 300, 40),
            ]
        )
    )
    actual = find_near_duplicates(make_docs_df(spark, rows)).collect()
    assert Counter(row.class_id for row in actual) == {0: 301, 301: 1}


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_prose(1, 300)
    rows = [
        (7, replace_random_words(text, 1, 1)),
        (3, text),
        (3, text),
        (None, text),
        (None, generate_prose(2, 50)),
        (9, None),
        (10, ""),
    ]
    docs = with_clashing_columns(make_docs_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sort_rows(row[:2] for row in deduplicated.collect()) == sort_rows(
        [(3, text), rows[4], (9, None)]
    )


def test_empty_input_produces_no_clusters(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).collect() == []
