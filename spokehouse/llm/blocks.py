"""Utilities for blocks: batches of a few megabytes of documents that a task processes at once.

Operators that need a corpus-wide value per word or shingle avoid shuffling every occurrence. They
materialize their blocks, and each block looks up each of its distinct keys once. Keys are
hash-partitioned into *buckets*, and a block's keys for one bucket are packed into a single row, a
*request*. The responses are cogrouped with the materialized blocks, which are not shuffled. Even a
hot key is therefore shuffled only once per block. A bucket holds about as many keys as a block, plus
one entry per block for a key that occurs everywhere; larger blocks limit that skew on a very large corpus.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.arrays import lengths_to_offsets, from_binary, to_binary
from spokehouse.session import create_temp_dir, num_shuffle_partitions

BLOCK_BYTES_SETTING = "spark.spokehouse.blockBytes"
_DEFAULT_BLOCK_BYTES = 8 << 20
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 64


def block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES)))


def sanitized_text() -> Column:
    """Make ``text`` safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_columns,
    )


def _release_memory() -> None:
    """Release unused Arrow memory to the OS. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, each ending with the row at which ``column`` reaches ``size`` bytes."""
    buffered, remaining_bytes = [], size
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield from _concat_batches(buffered)
                buffered, remaining_bytes = [], size
    if buffered:
        yield from _concat_batches(buffered)


def _concat_batches(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.concat_batches(batches) if len(batches) > 1 else batches[0]
    _release_memory()


def iter_numbered_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each block from ``iter_blocks`` with an id that is unique across the stage's tasks."""
    return enumerate(iter_blocks(batches, size), TaskContext.get().partitionId() << 32)


def make_block_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
):
    """Create an Arrow UDF that applies ``func`` one block at a time. The input must not contain nulls."""
    size = block_bytes(spark)

    def apply(values: pa.Array) -> pa.Array:
        blocks = iter_blocks([pa.record_batch({"value": values})], size, "value")
        return pa.concat_arrays([func(block["value"]) for block in blocks])

    return F.arrow_udf(apply, return_type)


def materialize_blocks(
    df: DataFrame, output_dir: str | None = None, min_partitions: int = 1
) -> DataFrame:
    """Write ``df`` to shared storage, bucketed so that grouping by ``block`` needs no shuffle.

    Writing also keeps block membership stable if executors are lost. Bucketing requires a catalog
    table; the table is dropped immediately, which leaves its files in place. The number of buckets
    is the larger of the shuffle partition count and ``min_partitions``, up to Spark's limit.
    """
    spark = df.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    path = f"{output_dir or create_temp_dir(spark, 'blocks')}/{table_name}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = df.write.bucketBy(
        min(max(num_shuffle_partitions(spark), min_partitions), max_buckets), "block"
    )
    writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def apply_per_block(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup materialized blocks with ``responses`` and apply ``func``. Only ``responses`` is shuffled."""
    # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references.
    left, right = (df.toDF(*df.columns).groupBy("block") for df in (blocks, responses))
    return left.cogroup(right).applyInArrow(
        lambda block, rows: _release_memory_and_return(func(block, rows)), schema
    )


def apply_per_bucket(
    requests: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return requests.groupBy("bucket").applyInArrow(
        lambda bucket: _release_memory_and_return(func(bucket)), schema
    )


def _release_memory_and_return(result: pa.Table) -> pa.Table:
    _release_memory()
    return result


def bucket_count(docs: DataFrame, size: int) -> int:
    """Return a bucket count of about one per block, so buckets and blocks hold similar numbers of keys."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(math.ceil(total_bytes / size), num_shuffle_partitions(docs.sparkSession))


def aggregate_corpus_counts(
    requests: DataFrame, unpack_keys: Callable[[pa.ChunkedArray], pa.Array]
) -> DataFrame:
    """Return the corpus-wide ``totals`` for the keys of each request ``(block, bucket, keys, counts)``.

    ``unpack_keys`` decodes the ``keys`` column. Counts are packed as 32-bit and totals as 64-bit integers.
    Each response also includes ``counted``, the number of distinct keys in its bucket with a nonzero total.
    """

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        key_indices = unpack_keys(bucket["keys"]).dictionary_encode().indices.to_numpy()
        counts, offsets = from_binary(bucket["counts"], np.int32)
        totals = np.bincount(key_indices, counts).astype(np.int64)
        responses = bucket.select(["block", "bucket"]).append_column(
            "totals", to_binary(totals[key_indices], offsets)
        )
        return responses.append_column(
            "counted", pa.repeat(int(np.count_nonzero(totals)), len(bucket))
        )

    return apply_per_bucket(
        requests,
        aggregate_bucket,
        "block long, bucket int, totals binary, counted long",
    )
