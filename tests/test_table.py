"""Tests for atomic table writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spokehouse.functions.times import merge_intervals
from spokehouse.schemas import READING_KEY, STAGING_SCHEMA
from spokehouse.sources.merging import UpsertTable
from spokehouse.sources.table import Table
from tests.builders import make_df, reading
from tests.comparing import to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "a table"), STAGING_SCHEMA, dated_by="reported_at"
    )


def _rows(spark, *ids_and_days):
    return make_df(
        spark,
        STAGING_SCHEMA,
        [
            reading(station_id, f"2025-04-{day:02d} 23:30")
            for station_id, day in ids_and_days
        ],
    )


def _concat_station_ids(df):
    return "".join(station_id for (station_id,) in to_sorted_tuples(df, "station_id"))


def test_new_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == make_df(table.spark, STAGING_SCHEMA, []).dtypes
    assert table.read().isEmpty()


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, table
):
    table.append(_rows(spark, ("a", 1), ("b", 2)))
    table.append(_rows(spark, ("c", 2), ("d", 3)))
    snapshot_df = table.read()
    first_day_files = table.read(["2025-04-01"]).inputFiles()
    table.replace(_rows(spark, ("e", 2)), days=["2025-04-02", "2025-04-03"])
    assert (_concat_station_ids(table.read()), _concat_station_ids(snapshot_df)) == (
        "ae",
        "abcd",
    )
    assert table.read(["2025-04-01"]).inputFiles() == first_day_files
    assert (table.version, table.days(), table.days(since="2025-04-02")) == (
        3,
        ["2025-04-01", "2025-04-02"],
        ["2025-04-02"],
    )
    assert _concat_station_ids(table.read_written_after(1)[0]) == "e"
    stale_write_dir, stale_partition_dir = table.unlisted_folders()
    assert (
        _concat_station_ids(spark.read.parquet(stale_write_dir)),
        _concat_station_ids(spark.read.parquet(stale_partition_dir)),
    ) == ("cd", "b")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(_rows(spark, ("a", 1)))
    replacement_df = _rows(spark, ("b", 1), ("c", 2)).repartition(2)
    with pytest.raises(PySparkException):
        table.replace(
            replacement_df.withColumn(
                "name", F.expr("IF(name = 'c', raise_error('stop'), name)")
            )
        )
    assert (_concat_station_ids(table.read()), table.version) == ("a", 1)


def test_empty_append_does_not_create_version(spark, table):
    table.append(_rows(spark, ("a", 1)))
    table.append(_rows(spark))
    assert table.version == 1


def test_tracks_last_committed_batch_id(spark, table):
    assert not table.has_batch(0)
    table.append(_rows(spark, ("a", 1)), batch=0)
    table.append(_rows(spark, ("b", 1)))
    assert table.has_batch(0) and not table.has_batch(1)


def test_extreme_date_partitions_sort_chronologically(spark, table):
    times = ["0001-01-01 00:00", "1969-12-31 23:59:59.999999", "9999-12-31 23:00"]
    df = make_df(spark, STAGING_SCHEMA, [reading(time=time) for time in times])
    table.append(
        df.union(
            df.withColumn("reported_at", F.timestamp_seconds(F.lit(253_402_300_800)))
        )
    )
    assert table.days() == ["0001-01-01", "1969-12-31", "9999-12-31", "+10000-01-01"]
    assert table.read(table.days_of(df)).count() == 3


def test_reads_only_affected_hours(spark, table):
    table.append(
        make_df(
            spark,
            STAGING_SCHEMA,
            [reading(str(hour), f"2025-04-01 0{hour}:30") for hour in range(10)],
        )
    )
    incoming_df = make_df(
        spark,
        STAGING_SCHEMA,
        [reading(time=f"2025-04-01 0{hour}:00") for hour in (1, 2, 8)],
    )
    assert (
        _concat_station_ids(table.read_periods(table.periods_of(incoming_df))) == "128"
    )


def test_merge_intervals_closes_smallest_gaps_when_over_limit():
    intervals = [(start, start + 1) for start in (0, 1, 3, 10, 30)]
    assert merge_intervals(intervals, 3) == [(0, 4), (10, 11), (30, 31)]


def test_partition_compaction_removes_superseded_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("spokehouse.sources.table._MOST_FOLDERS_PER_DAY", 2)
    upsert_table = UpsertTable(
        spark, str(tmp_path), STAGING_SCHEMA, "reported_at", READING_KEY, ["free_bikes"]
    )
    snapshots = []
    for bikes in (1, 2, 0, 3):
        upsert_table.offer(make_df(spark, STAGING_SCHEMA, [reading(free_bikes=bikes)]))
        snapshots.append(
            [
                count
                for (count,) in to_sorted_tuples(
                    upsert_table.table.read(), "free_bikes"
                )
            ]
        )
    assert snapshots == [[1], [1, 2], [1, 2], [3]]
