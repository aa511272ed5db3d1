"""Shuffle distinct words so that each is processed once, regardless of its frequency in the corpus."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    TOKEN_DTYPE,
    TokenizedTexts,
    lengths_to_offsets,
    from_binary,
    hash_strings,
    run_offsets,
    concat_by_indices,
    to_binary,
    to_lists,
)
from spokehouse.llm.blocks import (
    block_bytes,
    bucket_count,
    apply_per_block,
    apply_per_bucket,
    iter_numbered_blocks,
    materialize_blocks,
    select_texts,
)

# Columns of a materialized block that record which word occurs at each position of its documents.
POSITIONS_SCHEMA = "block long, doc_ids array<long>, bounds array<int>, slots binary"
# Delimits the words in a request; this byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def partition_vocabulary(
    words: TokenizedTexts, buckets: int
) -> tuple[TokenizedTexts, dict[str, pa.Array], np.ndarray]:
    """Hash-partition a block's vocabulary into buckets.

    Returns the same words with the vocabulary reindexed in request order, the request columns
    ``bucket`` and ``keys``, and the requests' offsets into the vocabulary.
    """
    bucket_ids = (hash_strings(words.vocabulary) % np.uint64(buckets)).astype(np.int32)
    # Sorting the words improves compression of both requests and responses.
    order = pc.sort_indices(words.vocabulary).to_numpy()
    order = order[np.argsort(bucket_ids[order], kind="stable")]
    vocabulary = words.vocabulary.take(order).cast(pa.binary())
    bucket_ids = bucket_ids[order]
    offsets = run_offsets(bucket_ids)
    keys = pc.binary_join(to_lists(vocabulary, offsets), _SEPARATOR)
    reindexed = TokenizedTexts(
        vocabulary, np.argsort(order).astype(np.int32)[words.slots], words.bounds
    )
    return (
        reindexed,
        {"bucket": pa.array(bucket_ids[offsets[:-1]]), "keys": keys},
        offsets,
    )


def requested_words(keys: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Split a column of request keys into a flat array of words."""
    return pc.split_pattern(to_binary(*from_binary(keys)), _SEPARATOR).flatten()


def to_single_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_lists(values, np.array([0, len(values)]))


def positions_row(
    block_id: int, doc_ids: pa.Array, words: TokenizedTexts
) -> dict[str, pa.Array]:
    """Build the ``POSITIONS_SCHEMA`` columns for one block."""
    return {
        "block": pa.array([block_id]),
        "doc_ids": to_single_list(doc_ids),
        "bounds": to_single_list(words.bounds.astype(np.int32)),
        "slots": to_binary(words.slots, np.array([0, len(words.slots)])),
    }


def read_positions(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the document ids, word ids and document offsets stored by ``positions_row``."""
    word_ids, _ = from_binary(block["slots"], np.int32)
    return block["doc_ids"][0].values, word_ids, block["bounds"][0].values.to_numpy()


def encode_by_word(
    docs: DataFrame,
    split: Callable[[pa.Array], TokenizedTexts],
    encode_word: Callable[[bytes], Sequence[int]],
) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, calling ``encode_word`` once per distinct word in the corpus.

    ``split`` tokenizes texts into words with positions. Each block's distinct words are shuffled to
    their hash buckets and encoded there, and the token ids are then reassembled in document order.
    """
    # Positions use little memory, and larger blocks shuffle fewer duplicate words.
    block_size = 2 * block_bytes(docs.sparkSession)
    num_buckets = bucket_count(docs, block_size)

    def tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_numbered_blocks(batches, block_size):
            words, requests, _ = partition_vocabulary(split(block["text"]), num_buckets)
            request_list = to_single_list(pa.record_batch(requests).to_struct_array())
            yield pa.record_batch(
                positions_row(block_id, block["doc_id"], words)
                | {"requests": request_list}
            )

    def encode_bucket(bucket: pa.Table) -> pa.Table:
        request_words = pc.split_pattern(bucket["keys"].combine_chunks(), _SEPARATOR)
        dict_encoded = request_words.flatten().dictionary_encode()
        tokens_by_word = pa.array(
            map(encode_word, dict_encoded.dictionary.to_pylist()), pa.list_(pa.uint32())
        )
        token_ids = tokens_by_word.take(dict_encoded.indices)
        request_offsets = request_words.offsets.to_numpy()
        token_offsets = token_ids.offsets.to_numpy()
        response = bucket.select(["block", "bucket"])
        response = response.append_column(
            "ids",
            to_binary(token_ids.flatten().to_numpy(), token_offsets[request_offsets]),
        )
        return response.append_column(
            "lengths", to_binary(np.diff(token_offsets), request_offsets)
        )

    def reassemble_docs(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, word_ids, doc_offsets = read_positions(block)
        responses = responses.sort_by("bucket")
        token_ids, _ = from_binary(responses["ids"], TOKEN_DTYPE)
        lengths, _ = from_binary(responses["lengths"], np.int32)
        tokens_by_word = to_binary(token_ids, lengths_to_offsets(lengths))
        return pa.table(
            {
                "doc_id": doc_ids,
                "ids": concat_by_indices(tokens_by_word, word_ids, doc_offsets),
            }
        )

    schema = f"{POSITIONS_SCHEMA}, requests array<struct<bucket: int, keys: binary>>"
    blocks_df = materialize_blocks(
        select_texts(docs).mapInArrow(tokenize_blocks, schema)
    )
    requests_df = blocks_df.select("block", F.inline("requests"))
    responses_df = apply_per_bucket(
        requests_df, encode_bucket, "block long, bucket int, ids binary, lengths binary"
    )
    return apply_per_block(
        blocks_df.drop("requests"),
        responses_df,
        reassemble_docs,
        "doc_id long, ids binary",
    )
