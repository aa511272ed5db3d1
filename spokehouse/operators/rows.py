"""Deduplication, join and other DataFrame helpers shared by the operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.session import max_group_rows

_TIME_BOUND_BUCKETS = 2**21
_BITMAP_WORDS = 1 << 20
# With NumPy arrays, a task can hold this multiple of the usual per-group row limit.
_NARROW_ROWS_MULTIPLIER = 20
_MAX_COLLECTED_GROUPS = 10_000


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key by ``order``, with nulls sorting first.

    Uses an aggregate rather than a window to handle skew: partial aggregation reduces each task's
    rows to one per key before the shuffle, so a hot key costs no more than any other.
    """
    return _deduplicate_by_key(rows, key, order, F.max)


def least_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order``; see ``greatest_per_key``."""
    return _deduplicate_by_key(rows, key, order, F.min)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    columns = rows.columns
    sort_columns = [
        name for name in dict.fromkeys([*order, *columns]) if name not in key
    ]
    aggregated = rows.groupBy(*key).agg(
        agg_func(F.struct(*sort_columns)).alias("picked")
    )
    return aggregated.selectExpr(
        *(name if name in key else f"picked.{name}" for name in columns)
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key; like ``greatest_per_key``, but optimized for long histories.

    The first column in ``order`` must be a non-null timestamp.

    Comparing whole rows makes Spark sort its input, so outdated rows are filtered out first. Keys
    are hashed into a fixed number of buckets to bound the broadcast size. A row is dropped if it is
    older than the latest timestamp of every key in its bucket.
    """
    time_column, key_hash = order[0], F.xxhash64(*key)
    lower_bounds = (
        rows.groupBy(key_hash.alias("digest"))
        .agg(F.max(time_column).alias("newest"))
        .groupBy(F.pmod("digest", _TIME_BOUND_BUCKETS).alias("bucket"))
        .agg(F.min("newest").alias("floor"))
    )
    is_candidate = (F.pmod(key_hash, _TIME_BOUND_BUCKETS) == F.col("bucket")) & (
        F.col(time_column) >= F.col("floor")
    )
    return greatest_per_key(
        rows.join(F.broadcast(lower_bounds), is_candidate, "left_semi"), key, order
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key onto ``rows``, which may be heavily skewed.

    The join is null-safe. This also forces Spark to reshuffle both sides, which its skew join
    optimization requires; a plain join with an aggregate on the same key is never split.
    """
    key_aliases = {name: f"right_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> {alias}" for name, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def bitmap_semi_join(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str | Column]
) -> DataFrame:
    """Return rows whose key is in ``keys_df``, with possible false positives, without shuffling ``rows``.

    The keys are hashed into a fixed-size bitmap to bound the broadcast size.
    """
    return _join_key_bitmap(rows, keys_df, key, "left_semi")


def bitmap_anti_join(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str | Column]
) -> DataFrame:
    """Return the exact complement of ``bitmap_semi_join``. Rows with equal keys are kept or dropped together."""
    return _join_key_bitmap(rows, keys_df, key, "left_anti")


def _join_key_bitmap(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str | Column], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*key)
    word_index = key_hash.bitwiseAND(_BITMAP_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    bitmap = keys_df.groupBy(word_index.alias("bitmap_word")).agg(
        F.bit_or(bit_mask).alias("bitmap_bits")
    )
    is_set = (word_index == F.col("bitmap_word")) & (
        bit_mask.bitwiseAND(F.col("bitmap_bits")) != 0
    )
    return rows.join(F.broadcast(bitmap), is_set, how)


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column | str]
) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    reparse a document for every predicate on it. Generator output columns are not inlined.
    Filters on other columns are still pushed down to the scan.
    """
    expressions = [
        F.expr(value) if isinstance(value, str) else value for value in columns.values()
    ]
    computed = F.struct(*(expr.alias(name) for name, expr in zip(columns, expressions)))
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, F.inline(F.array(computed)))


def max_narrow_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows (a few numeric columns) that one task can hold."""
    return _NARROW_ROWS_MULTIPLIER * max_group_rows(spark)


def split_by_group_size(
    rows: DataFrame, group: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task's memory and oversized groups (None if there are none)."""
    max_rows = max_narrow_rows(rows.sparkSession)
    large_groups = (
        rows.groupBy(group).count().filter(F.col("count") > max_rows).select(group)
    )
    large_group_keys = [
        row[0] for row in large_groups.limit(_MAX_COLLECTED_GROUPS + 1).collect()
    ]
    if not large_group_keys:
        return rows, None
    if len(large_group_keys) > _MAX_COLLECTED_GROUPS:
        return join_lookup(rows, large_groups, [group], "left_anti"), join_lookup(
            rows, large_groups, [group], "left_semi"
        )
    is_large = F.col(group).isin(large_group_keys)
    return rows.filter(~is_large), rows.filter(is_large)
