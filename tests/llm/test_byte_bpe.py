import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import byte_bpe, queries
from tests.comparing import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    sort_rows,
    generate_prose,
    unpack_token_ids,
    with_clashing_columns,
)

TRICKY_TEXTS = st.text(
    " \t\n\r\x0b\x1c\x85\xa0 \u2003\u3000'sdlrevtmA1٣é©“漢🚲.-\u0301\x00", max_size=30
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(queries.tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_pre_tokenization_and_merges_match_tiktoken(ranks, expected_ids):
    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
    def assert_matches_tiktoken(texts):
        words = byte_bpe.pre_tokens(pa.array(texts))
        encoded = [
            byte_bpe.merge_bytes(word.encode(), ranks)
            for word in words.vocabulary.to_pylist()
        ]
        for text, start, stop in zip(texts, words.bounds, words.bounds[1:]):
            assert [
                token
                for vocab_index in words.slots[start:stop]
                for token in encoded[vocab_index]
            ] == expected_ids(text)

    assert_matches_tiktoken()


def test_edge_case_rows_round_trip_exactly(cramped_spark, ranks, expected_ids):
    rows = EDGE_CASE_ROWS + [
        (seed, generate_prose(seed, 300)) for seed in range(20, 50)
    ]
    tokens = byte_bpe.encode(
        with_clashing_columns(make_docs_df(cramped_spark, rows)), ranks
    )
    actual = [
        (row.doc_id, unpack_token_ids(row.ids), row.decoded)
        for row in byte_bpe.decode(tokens, ranks).collect()
    ]
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_produces_no_token_ids(spark, ranks, rows):
    tokens = byte_bpe.decode(byte_bpe.encode(make_docs_df(spark, rows), ranks), ranks)
    assert sort_rows(tokens.collect()) == [(doc_id, b"", b"") for doc_id, _ in rows]


def test_decode_handles_null_and_unknown_ids(spark, ranks):
    ids_with_unknown = np.array([ranks[b"a"], 4_000_000], "<u4").tobytes()
    tokens = spark.createDataFrame(
        [(None, "old"), (ids_with_unknown, "old")], "ids binary, decoded string"
    )
    assert [row.decoded for row in byte_bpe.decode(tokens, ranks).collect()] == [
        b"",
        "a\ufffd".encode(),
    ]


def test_round_trip_query_hashes_every_document(spark, small_sample, expected_ids):
    expected = []
    for row in read_table(small_sample, "documents"):
        ids = np.array(expected_ids(row["text"]), "<u4")
        text = row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text).hexdigest(),
            )
        )
    assert sort_rows(
        queries.bpe_round_trip(spark, small_sample).collect()
    ) == sort_rows(expected)
