"""Convert data lake rows with string timestamps into typed staging table rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import parse_timestamp
from spokehouse.operators.rows import (
    bitmap_anti_join,
    join_lookup,
    bitmap_semi_join,
    with_columns_evaluated_once,
)
from spokehouse.schemas import STAGING_SCHEMA, TIMESTAMP_COLUMNS

MERGE_KEY = ("station_id", "reported_at")


def parse_timestamps(
    lake: DataFrame, columns: Sequence[str] = ("reported_at",)
) -> DataFrame:
    """Parse the given timestamp columns, dropping rows where any of them is null or unparseable."""
    return with_columns_evaluated_once(
        lake, {name: parse_timestamp(name) for name in columns}
    ).dropna(subset=columns)


def stage(lake: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the staging columns, plus those in ``keep``, from rows where both timestamps parse."""
    return parse_timestamps(lake, TIMESTAMP_COLUMNS).select(
        *STAGING_SCHEMA.names, *keep
    )


def get_unparseable_rows(lake: DataFrame) -> DataFrame:
    """Return the rows that ``stage`` rejects, unchanged."""
    reported_at, ingested_at = (parse_timestamp(name) for name in TIMESTAMP_COLUMNS)
    return lake.filter(reported_at.isNull() | ingested_at.isNull())


def get_high_water_mark(staged: DataFrame) -> int | None:
    """Return the maximum ``reported_at`` in epoch microseconds, or None if nothing is staged."""
    return staged.agg(F.unix_micros(F.max("reported_at"))).first()[0]


def filter_after_high_water_mark(
    incoming: DataFrame, high_water_mark: int | None
) -> DataFrame:
    """Return rows strictly newer than the high-water mark, or all rows if it is None."""
    return (
        incoming
        if high_water_mark is None
        else incoming.filter(F.unix_micros("reported_at") > high_water_mark)
    )


def upsert(
    staged: DataFrame, incoming: DataFrame, key: Sequence[str] = MERGE_KEY
) -> DataFrame:
    """Return all incoming rows, plus the staged rows with no matching key in ``incoming``.

    Few staged rows are replaced, so a bitmap prefilter limits the shuffle to possible matches.
    """
    incoming_keys = incoming.select(*key)
    if (
        "reported_at" in key
        and (high_water_mark := get_high_water_mark(staged)) is not None
    ):
        # Most rows are past the high-water mark, so they can't match and would only saturate the bitmap.
        incoming_keys = incoming_keys.filter(
            F.isnull("reported_at") | (F.unix_micros("reported_at") <= high_water_mark)
        )
    false_positives = join_lookup(
        bitmap_semi_join(staged, incoming_keys, key),
        incoming_keys.distinct(),
        key,
        "left_anti",
    )
    return incoming.unionByName(
        bitmap_anti_join(staged, incoming_keys, key)
    ).unionByName(false_positives)
