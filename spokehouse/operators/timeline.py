"""Skew-resistant window operations per key: lag, lead, row numbering and run detection.

A window sends all rows of a key to one task. That is fine for a single station, but not for a
placeholder id shared by thousands of stands. A ``Timeline`` therefore counts rows per key first.
Non-skewed keys use a plain window and one shuffle. Skewed keys are range-partitioned into slices;
each slice is windowed separately, and a small boundary table supplies the values from the slices
before and after it. Both paths produce the same rows. The row count also sets the number of
partitions, so a larger table gets more tasks rather than larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.operators.rows import join_lookup
from spokehouse.session import (
    Materializer,
    materialized,
    max_group_rows,
    num_shuffle_partitions,
)

TASK_ROWS_SETTING = "spark.spokehouse.taskRows"
_DEFAULT_TASK_ROWS = 500_000
# A key outside the largest 10,000 has under 0.01% of the rows, which a plain window can handle.
_MAX_CROWDED_KEYS = 10_000
_MIN_TASKS = 16
_SO_FAR = "ROWS UNBOUNDED PRECEDING"
_WHOLE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def _detect_skewed_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[int, Column | None]:
    """Return the row count and a predicate matching keys too large for one task (None if there are none)."""
    spark = rows.sparkSession
    key_hash = F.xxhash64(*key)
    key_counts = rows.groupBy(key_hash.alias("digest")).agg(F.expr("count(*) AS size"))
    # Aggregate all small keys into one bucket with a null hash.
    large_key_hash = F.expr(
        f"IF(size > {max_group_rows(spark)}, digest, NULL) AS digest"
    )
    bucket_counts = key_counts.groupBy(large_key_hash).agg(F.expr("sum(size) AS size"))
    top_buckets = (
        bucket_counts.orderBy(F.desc("size")).limit(_MAX_CROWDED_KEYS + 1).collect()
    )
    count = (
        rows.count()
        if len(top_buckets) > _MAX_CROWDED_KEYS
        else sum(row.size for row in top_buckets)
    )
    skew_threshold = min(
        count / max(num_shuffle_partitions(spark), _MIN_TASKS),
        _get_rows_per_task(spark),
    )
    skewed_hashes = [
        row.digest
        for row in top_buckets
        if row.digest is not None and row.size > skew_threshold
    ]
    return count, key_hash.isin(skewed_hashes) if skewed_hashes else None


def _dealt_by_key(rows: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Repartition by ``key``, deriving the number of partitions from the approximate row ``count``.

    Spark sizes partitions by compressed bytes and never increases their number, but a station's
    readings take many times that space in a sort or a hash table.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(count / _get_rows_per_task(spark))
    if num_partitions <= 1:
        return rows.repartition(*key)
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key
    )


def _repartition_with_hashed_labels(
    rows: DataFrame, label_cols: Sequence[str], count: int
) -> DataFrame:
    """Repartition by ``_lot``, shuffling each distinct combination of ``label_cols`` once instead of per row.

    During the shuffle, labels are replaced by a 64-bit hash, which only has to be unique within a ``_lot``.
    """
    # xxhash64 skips nulls, so include null flags to capture their positions.
    label_hash = F.xxhash64(*label_cols, *map(F.isnull, label_cols)).alias("_digest")
    encoded = rows.select("*", label_hash).drop(*label_cols)
    lookup = (
        rows.select("_lot", *label_cols)
        .distinct()
        .select("_lot", label_hash, F.struct(*label_cols).alias("_labels"))
    )
    decoded_labels = F.expr(
        f"first(_labels) OVER (PARTITION BY _digest, _lot ORDER BY _labels IS NULL {_SO_FAR})"
    )
    return (
        _dealt_by_key(
            encoded.unionByName(lookup, allowMissingColumns=True), ["_lot"], count
        )
        .withColumn("_found", decoded_labels)
        .filter("_labels IS NULL")
        .select(
            *(f"_found.{name}" if name in label_cols else name for name in rows.columns)
        )
    )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``key`` for window operations, split into non-skewed and skewed keys."""

    key: tuple[str, ...]
    ordinary: DataFrame
    crowded: DataFrame | None
    keep: Materializer

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], keep: Materializer = materialized
    ) -> Timeline:
        """Group ``rows`` by ``key``. This triggers one count job over the key columns.

        ``keep`` materializes the slices of skewed keys; recurring jobs should pass their ``workspace``.
        """
        count, is_skewed = _detect_skewed_keys(rows, key)
        if is_skewed is None:
            return cls(tuple(key), _dealt_by_key(rows, key, count), None, keep)
        return cls(
            tuple(key),
            _dealt_by_key(rows.filter(~is_skewed), key, count),
            rows.filter(is_skewed),
            keep,
        )

    @classmethod
    def of_labelled(
        cls, rows: DataFrame, key: Sequence[str], label_cols: Sequence[str]
    ) -> Timeline:
        """Like ``of``, for rows dominated by repeated strings (``label_cols``), such as station names.

        An extra scan and sort make the shuffle much smaller, which pays off once the rows exceed one task.
        Adds the column ``_lot``, a hash of the key.
        """
        count, is_skewed = _detect_skewed_keys(rows, key)
        rows = rows.withColumn("_lot", F.hash(*key))
        non_skewed, skewed = (
            (rows, None)
            if is_skewed is None
            else (rows.filter(~is_skewed), rows.filter(is_skewed))
        )
        if count <= _get_rows_per_task(rows.sparkSession):
            return cls(
                tuple(key), _dealt_by_key(non_skewed, key, count), skewed, materialized
            )
        return cls(
            ("_lot", *key),
            _repartition_with_hashed_labels(non_skewed, label_cols, count),
            skewed,
            materialized,
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )

    def apply(self, step: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a filter, projection or aggregation. It must not combine rows across keys."""
        skewed = None if self.crowded is None else step(self.crowded)
        return Timeline(self.key, step(self.ordinary), skewed, self.keep)

    def walk(
        self,
        order: Sequence[str],
        *,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        upcoming: Sequence[str] = (),
        running: Sequence[str] = (),
        numbered: bool = False,
    ) -> Timeline:
        """Add window columns computed per key in ascending ``order``, nulls first.

        Each column in ``previous`` adds ``prev_<name>`` (lag), and in ``following`` ``next_<name>`` (lead).
        ``upcoming`` adds ``upcoming_<name>``, the next non-null value, and ``running`` adds
        ``running_<name>``, the cumulative sum including the current row. ``numbered`` adds
        ``position``, the 1-based row number, and ``length``, the key's row count.
        """
        order = list(dict.fromkeys([*order, *previous, *following, *upcoming]))
        window = _TimelineWindow(
            self.key, order, previous, following, upcoming, running, numbered
        )
        skewed = (
            None if self.crowded is None else window.in_slices(self.crowded, self.keep)
        )
        return Timeline(
            self.key, window.in_one_window(self.ordinary), skewed, self.keep
        )

    def runs(
        self, order: Sequence[str], same: Sequence[str], following: Sequence[str] = ()
    ) -> Timeline:
        """Keep the first row of each run of consecutive rows with equal ``same`` columns (gaps and islands).

        Adds the 1-based ``run_number``, ``run_rows``, and ``next_<name>`` from the first row of the
        next run for each column in ``following``.
        """
        run_starts = (
            self.apply(lambda rows: rows.withColumn("_state", F.struct(*same)))
            .walk(order, previous=["_state"], numbered=True)
            .apply(
                lambda rows: rows.filter("NOT _state <=> prev__state")
                .withColumnsRenamed({"position": "_start", "length": "_rows"})
                .drop("_state", "prev__state")
            )
        )
        run_length = F.expr("coalesce(next__start, _rows + 1) - _start")
        return run_starts.walk(
            ["_start"], following=["_start", *following], numbered=True
        ).apply(
            lambda rows: rows.withColumn("run_rows", run_length)
            .withColumnRenamed("position", "run_number")
            .drop("_start", "next__start", "_rows", "length")
        )


@dataclass(frozen=True)
class _TimelineWindow:
    key: Sequence[str]
    order: Sequence[str]
    previous: Sequence[str]
    following: Sequence[str]
    upcoming: Sequence[str]
    running: Sequence[str]
    numbered: bool

    def in_one_window(self, rows: DataFrame) -> DataFrame:
        numbering_exprs = (
            self._numbering(self.key, "position", "length") if self.numbered else []
        )
        return rows.selectExpr("*", *self._neighbors(self.key), *numbering_exprs)

    def in_slices(self, rows: DataFrame, keep: Materializer) -> DataFrame:
        # The source partition id breaks ties, so even identical rows spread across slices.
        # Materialize the slices, because both consumers below must see the same range boundaries.
        sliced = keep(
            rows.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(*self.key, *self.order, "_origin")
            .select(*rows.columns, F.spark_partition_id().alias("_slice"))
        )
        slice_key = [*self.key, "_slice"]
        windowed = sliced.selectExpr(
            "*",
            *self._neighbors(slice_key),
            *self._numbering(slice_key, "_nth", "_slice_rows"),
        )
        output_exprs = [
            *(
                f"IF(_nth = 1, _row_before.{n}, prev_{n}) AS prev_{n}"
                for n in self.previous
            ),
            *(
                f"IF(_nth = _slice_rows, _row_after.{n}, next_{n}) AS next_{n}"
                for n in self.following
            ),
            *(
                f"coalesce(upcoming_{n}, _{n}_after) AS upcoming_{n}"
                for n in self.upcoming
            ),
            *(f"running_{n} + _{n}_before AS running_{n}" for n in self.running),
        ]
        if self.numbered:
            output_exprs += ["_nth + _rows_before AS position", "_key_rows AS length"]
        # Safe to broadcast: ranges are contiguous, so there are at most (partitions + skewed keys) boundary rows.
        joined = join_lookup(windowed, F.broadcast(self._borders(sliced)), slice_key)
        return joined.selectExpr(*rows.columns, *output_exprs)

    def _window(self, partition_cols: Sequence[str], frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(self.order)} {frame})"

    def _neighbors(self, partition_cols: Sequence[str]) -> list[str]:
        window = self._window(partition_cols)
        running_window = self._window(partition_cols, _SO_FAR)
        return [
            *(f"lag({n}) {window} AS prev_{n}" for n in self.previous),
            *(f"lead({n}) {window} AS next_{n}" for n in self.following),
            *(
                f"lead({n}) IGNORE NULLS {window} AS upcoming_{n}"
                for n in self.upcoming
            ),
            *(
                f"coalesce(sum({n}) {running_window}, 0) AS running_{n}"
                for n in self.running
            ),
        ]

    def _numbering(
        self, partition_cols: Sequence[str], position: str, length: str
    ) -> list[str]:
        frames = {position: _SO_FAR, length: _WHOLE}
        return [
            f"count(*) {self._window(partition_cols, frame)} AS {name}"
            for name, frame in frames.items()
        ]

    def _borders(self, sliced: DataFrame) -> DataFrame:
        """Return, for each slice of a key, its adjacent rows and the totals of the preceding slices."""
        sort_key = F.struct(*self.order)
        slice_stats = sliced.groupBy(*self.key, "_slice").agg(
            F.min(sort_key).alias("_first"),
            F.max(sort_key).alias("_last"),
            F.count("*").alias("_size"),
            *(
                F.min(F.when(F.isnotnull(name), sort_key))[name].alias(f"first_{name}")
                for name in self.upcoming
            ),
            *(F.sum(name).alias(name) for name in self.running),
        )
        key_window = Window.partitionBy(*self.key)
        slice_window = key_window.orderBy("_slice")
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        following_slices = key_window.orderBy(F.desc("_slice")).rowsBetween(
            Window.unboundedPreceding, -1
        )

        def sum_preceding(name: str) -> Column:
            return F.coalesce(F.sum(name).over(preceding_slices), F.lit(0))

        return slice_stats.select(
            *self.key,
            "_slice",
            F.lag("_last").over(slice_window).alias("_row_before"),
            F.lead("_first").over(slice_window).alias("_row_after"),
            sum_preceding("_size").alias("_rows_before"),
            F.sum("_size").over(key_window).alias("_key_rows"),
            *(
                F.last(f"first_{name}", True)
                .over(following_slices)
                .alias(f"_{name}_after")
                for name in self.upcoming
            ),
            *(sum_preceding(name).alias(f"_{name}_before") for name in self.running),
        )
