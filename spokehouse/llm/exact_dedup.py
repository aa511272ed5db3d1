"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its document digests into runs. Each round shuffles and merges the runs of
``fan_in`` adjacent partitions, keeping only the preferred id for each distinct text. A single
binomial merge tree would end in one task, so each round also splits the digest range into
``fan_in`` subranges, each with its own tree. Later merges read from more partitions but over a
narrower range, and never hold more than one partition's worth of data. Each distinct text takes
one entry in a run, regardless of how many duplicates it has.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from spokehouse.llm.arrays import from_binary, run_offsets, to_binary
from spokehouse.llm.blocks import select_texts
from spokehouse.operators.rows import join_lookup, bitmap_semi_join
from spokehouse.session import materialized

# The dedup key is the text's SHA-256, plus its length and an independent hash to guard against collisions.
_KEY_DTYPE = np.dtype("S48")
# Fields are big-endian so that entries sort as raw bytes: by key, then preferred id first.
_ENTRY_DTYPE = np.dtype(
    [
        ("key", _KEY_DTYPE),
        ("unnamed", "u1"),
        ("rank", ">u8"),
        ("row", ">i8"),
        ("size", ">i8"),
    ]
)
# XOR masks that convert a signed id to an unsigned rank and back.
_RANK_MASKS = {"smallest": np.uint64(1 << 63), "largest": np.uint64((1 << 63) - 1)}
_RUNS_SCHEMA = "tree long, part long, entries binary"
_GROUPS_SCHEMA = "key binary, keep_id long, keep_row long, group_size long"


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    ignore_case: bool = True,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every input row.

    Rows are duplicates if their texts are identical, after lower-casing A-Z if ``ignore_case`` is set.
    Each group keeps the row with the ``"smallest"`` or ``"largest"`` id; null ids rank last. Null and
    empty texts are treated as equal. Repeated rows all count towards ``group_size``, and exactly one
    row per group is kept.

    Every merge verifies matching digests using the text length and a second hash. If ``compare_texts``
    is set, a final pass also compares the full texts in each group and raises an error on a mismatch.
    """
    if keep not in _RANK_MASKS or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    mask = _RANK_MASKS[keep]
    texts = select_texts(docs)
    keyed = texts.mapInArrow(
        partial(_compute_dedup_keys, beside="doc_id", ignore_case=ignore_case),
        "key binary, doc_id long",
    )
    rows = materialized(keyed.withColumn("row", F.monotonically_increasing_id()))
    num_partitions = rows.rdd.getNumPartitions()

    runs = rows.mapInArrow(
        partial(_build_initial_runs, mask=mask, fan_in=fan_in), _RUNS_SCHEMA
    )
    num_ranges = fan_in
    while num_ranges < num_partitions:
        num_ranges *= fan_in
        runs = _merge_round(runs, fan_in, num_ranges)
    groups = runs.groupBy("tree", "part").applyInArrow(
        lambda group: _run_to_groups(_merge_runs(group), mask), _GROUPS_SCHEMA
    )

    result = join_lookup(rows, groups, ["key"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex(F.substring("key", 1, 32))).alias("text_sha256"),
    )
    if compare_texts:
        result = materialized(result)
        _check_hash_collisions(
            bitmap_semi_join(texts, result.filter("group_size > 1"), ["doc_id"]),
            ignore_case,
        )
    return result


def _check_hash_collisions(texts: DataFrame, ignore_case: bool) -> None:
    """Raise if different texts share a key. Map-side deduplication keeps frequent texts cheap to shuffle."""
    keyed = texts.mapInArrow(
        partial(_compute_dedup_keys, beside="text", ignore_case=ignore_case),
        "key binary, text string",
    )
    if collision := keyed.distinct().groupBy("key").count().filter("count > 1").first():
        raise ValueError(f"Different texts have the digest {collision.key.hex()}")


def _compute_dedup_keys(
    batches: Iterator[pa.RecordBatch], beside: str, ignore_case: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.ascii_lower(batch["text"]) if ignore_case else batch["text"]
        keys = pa.array((_key(text.as_buffer()) for text in texts), pa.binary())
        yield pa.record_batch(
            {"key": keys, "doc_id": batch["doc_id"], "text": texts}
        ).select(["key", beside])


def _key(text: pa.Buffer) -> bytes:
    return hashlib.sha256(text).digest() + len(text).to_bytes(8) + xxh3_64_digest(text)


def _build_initial_runs(
    batches: Iterator[pa.RecordBatch], mask: np.uint64, fan_in: int
) -> Iterator[pa.RecordBatch]:
    tree_id = TaskContext.get().partitionId() // fan_in
    for batch in batches:
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["key"], _ = from_binary(batch["key"], _KEY_DTYPE)
        entries["unnamed"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        entries["rank"] = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ mask
        entries["row"] = batch["row"].to_numpy()
        yield _range_partition_run(_deduplicate_entries(entries), tree_id, fan_in)


def _merge_round(runs: DataFrame, fan_in: int, num_ranges: int) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _range_partition_run(
                _merge_runs(group), group["tree"][0].as_py() // fan_in, num_ranges
            )
        )

    return runs.groupBy("tree", "part").applyInArrow(merge_group, _RUNS_SCHEMA)


def _merge_runs(runs: pa.Table) -> np.ndarray:
    return _deduplicate_entries(from_binary(runs["entries"], _ENTRY_DTYPE)[0])


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Return a sorted run with one entry per key. The stable sort detects and merges presorted runs."""
    entries = np.sort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    group_starts = run_offsets(entries["key"])[:-1]
    deduplicated = entries[group_starts]
    deduplicated["size"] = np.add.reduceat(entries["size"], group_starts)
    return deduplicated


def _range_partition_run(
    run: np.ndarray, tree_id: int, num_ranges: int
) -> pa.RecordBatch:
    """Split a sorted run into ``num_ranges`` equal-width digest ranges."""
    key_prefixes = (
        np.ascontiguousarray(run["key"])
        .view(">u4")[:: _KEY_DTYPE.itemsize // 4]
        .astype(np.int64)
    )
    range_ids = key_prefixes * num_ranges >> 32
    offsets = run_offsets(range_ids)
    range_ids = range_ids[offsets[:-1]]
    return pa.record_batch(
        {
            "tree": np.full_like(range_ids, tree_id),
            "part": range_ids,
            "entries": to_binary(run, offsets),
        }
    )


def _run_to_groups(run: np.ndarray, mask: np.uint64) -> pa.Table:
    return pa.table(
        {
            "key": to_binary(run["key"], np.arange(len(run) + 1)),
            "keep_id": pa.array(
                (run["rank"] ^ mask).view(np.int64), mask=run["unnamed"] == 1
            ),
            "keep_row": run["row"].astype(np.int64),
            "group_size": run["size"].astype(np.int64),
        }
    )
