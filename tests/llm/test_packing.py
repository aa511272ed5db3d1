import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokehouse.llm import packing, queries
from tests.comparing import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    sort_rows,
    unpack_token_ids,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.WORD_TOKENIZER_FILE)


def reference_chunks(path, rows, capacity):
    """Tokenize each full text and yield its chunks as ``(doc_id, start, ids, doc_tokens)``."""
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        yield from (
            (doc_id, start, ids[start : start + capacity], len(ids))
            for start in range(0, len(ids), capacity)
        )


def check_contiguous_fills(chunks, capacity):
    fill_levels = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == fill_levels[chunk.sequence_id]
        fill_levels[chunk.sequence_id] += chunk.length
    assert max(fill_levels.values()) <= capacity
    return fill_levels


def test_each_placement_minimizes_sum_of_squares():
    capacity, rng = 24, random.Random(1)
    packer = packing.LevelPacker(capacity)
    fill_levels = Counter()

    def sum_of_squares(levels):
        return sum(
            count**2
            for level, count in Counter(levels.values()).items()
            if level < capacity
        )

    for length in rng.choices(range(1, capacity + 1), k=400):
        candidate_bins = [
            bin_id
            for bin_id in [*fill_levels, "new"]
            if fill_levels[bin_id] + length <= capacity
        ]
        best_score = min(
            (
                sum_of_squares(fill_levels + Counter({bin_id: length})),
                -fill_levels[bin_id],
            )
            for bin_id in candidate_bins
        )
        bin_id, offset = packer.place(length)
        assert offset == fill_levels[bin_id]
        fill_levels[bin_id] += length
        assert (sum_of_squares(fill_levels), -offset) == best_score


def test_packs_each_token_of_edge_case_rows_exactly_once(cramped_spark, path):
    docs = with_clashing_columns(make_docs_df(cramped_spark, EDGE_CASE_ROWS))
    chunks = packing.pack_texts(docs, path, capacity=256, docs_per_stream=4).collect()
    actual = [
        (chunk.doc_id, chunk.start, unpack_token_ids(chunk.ids), chunk.doc_tokens)
        for chunk in chunks
    ]
    assert sort_rows(actual) == sort_rows(reference_chunks(path, EDGE_CASE_ROWS, 256))
    check_contiguous_fills(chunks, 256)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    lengths = {1: 7, 2: 8, 3: 2}
    rows = [
        (doc_id, np.full(length, doc_id + 10, "<u4").tobytes())
        for doc_id, length in lengths.items()
    ]
    tokens = spark.createDataFrame(
        [*rows, (4, None)], "doc_id long, ids binary"
    ).coalesce(1)
    actual = (
        packing.build_sequences(packing.pack(tokens, capacity=10), capacity=10)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.n_tokens, unpack_token_ids(row.ids)) for row in actual] == [
        (10, [12, 12, 12, 12, 12, 12, 12, 12, 1, 1]),
        (8, [11, 11, 11, 11, 11, 11, 11, 1]),
        (3, [13, 13, 1, 0, 0, 0, 0, 0, 0, 0]),
    ]


def test_empty_input_produces_no_chunks(spark, path):
    assert packing.pack_texts(make_docs_df(spark, []), path).collect() == []


def test_rejects_tokenizer_that_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        packing.tokenize(
            make_docs_df(spark, []), queries.tokenizer_path("byte_bpe_50k.json")
        )


def test_query_packs_sample_with_low_padding_overhead(spark, sample, path):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample, "documents")]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), doc_tokens)
        for doc_id, start, ids, doc_tokens in reference_chunks(path, rows, 2048)
    ]
    chunks = queries.packed_pieces(spark, sample).collect()
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)
    fill_levels = check_contiguous_fills(chunks, 2048)
    assert sum(fill_levels.values()) > 0.97 * 2048 * len(fill_levels)
