"""Scalability tests for rows per task and shuffle volume as the staging table grows."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokehouse.functions.times import DAY, period_start
from spokehouse.models import stockout
from spokehouse.operators import activity, audits, timeline
from spokehouse.operators.marts import (
    STATION_ID_KEY,
    STATION_NAME_KEY,
    station_deltas,
    station_velocity,
)
from spokehouse.operators.timeline import TASK_ROWS_SETTING, Timeline
from spokehouse.plans import marts
from spokehouse.queries import warehouse
from spokehouse.queries.inputs import create_temp_lake
from spokehouse.schemas import LAKE_SCHEMA, STAGING_SCHEMA, STATION_KEY
from spokehouse.session import MAX_GROUP_ROWS_SETTING
from spokehouse.sources.dataset import load
from spokehouse.sources.lake import list_lake_files, read_lake
from tests.builders import at, make_df, lake_row, reading

STATIONS, READINGS, SCANS = 100, 48_000, 2


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write staging files that each span the same two days, plus lake rows with one update and one insert."""
    output_dir = tmp_path_factory.mktemp("growth")
    start_epoch = int(at("2025-03-30 00:00").timestamp())
    readings_per_station = READINGS // STATIONS
    column_overrides = {
        "station_id": F.expr(f"string(id DIV {readings_per_station})"),
        "reported_at": F.expr(
            f"timestamp_seconds({start_epoch} + id % {readings_per_station} * 360)"
        ),
        "free_bikes": F.expr("int(id % 7)"),
    }
    readings_df = spark.range(0, READINGS, 1, SCANS).crossJoin(
        F.broadcast(make_df(spark, STAGING_SCHEMA, [reading()]))
    )
    readings_df.withColumns(column_overrides).drop("id").write.parquet(
        f"{output_dir}/staged_readings.parquet"
    )
    lake_rows = [
        lake_row("0", "2025-03-30T00:00:00Z", 9),
        lake_row("0", "2025-04-01T08:00:00Z", 8),
    ]
    make_df(spark, LAKE_SCHEMA, lake_rows).write.parquet(
        f"{output_dir}/lake_rows.parquet"
    )
    return str(output_dir)


def count_files_for_day(staged_df, day: str) -> int:
    """Count the files in a date partition. A shuffle would compact a partition this small into one file."""
    return sum(f"day={day}" in path for path in staged_df.inputFiles())


def test_upsert_does_not_shuffle_unchanged_rows(spark, data_dir):
    merged_df = warehouse.stage_upsert(spark, data_dir)
    assert (merged_df.count(), merged_df.filter("free_bikes > 6").count()) == (
        READINGS + 1,
        2,
    )
    assert count_files_for_day(merged_df, "2025-03-30") == SCANS + 1


@pytest.fixture
def long_staging(spark, data_dir):
    """Load staged readings in a session whose rows-per-task setting requires twelve tasks."""
    session = spark.newSession()
    session.conf.set("spark.spokehouse.taskRows", str(READINGS // 12))
    return load(session, data_dir, "staged_readings")


def get_plan_before_first_shuffle(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]


def test_reading_quality_repartitions_before_aggregating(long_staging):
    plan = get_plan_before_first_shuffle(audits.reading_quality(long_staging))
    assert ", 12), REPARTITION" in plan and "Aggregate" not in plan


def test_backtest_partition_count_scales_with_input_size(long_staging):
    first_day_df = long_staging.filter(F.col("reported_at") < at("2025-03-31 00:00"))
    assert [
        activity.anomaly_backtest(df).rdd.getNumPartitions()
        for df in (first_day_df, long_staging)
    ] == [6, 12]


def test_refresh_does_not_shuffle_staged_rows(spark, data_dir, monkeypatch):
    monkeypatch.setattr(marts, "build_marts", lambda *_: None)
    monkeypatch.setattr(marts, "control_totals", lambda tables: tables.staging.read())
    assert (
        count_files_for_day(warehouse.warehouse_refresh(spark, data_dir), "2025-03-30")
        == SCANS
    )


def test_incremental_load_does_not_shuffle_staged_rows(spark, data_dir):
    loaded_df = warehouse.stage_incremental(spark, data_dir)
    assert (loaded_df.count(), count_files_for_day(loaded_df, "2025-03-30")) == (
        READINGS + 1,
        SCANS,
    )


def test_clock_offsets_repartitions_before_aggregating(long_staging):
    plan = get_plan_before_first_shuffle(audits.clock_offsets(long_staging))
    assert ", 12), REPARTITION" in plan and "Aggregate" not in plan


def test_stockout_outcomes_respect_rows_per_task_limit(long_staging):
    assert (
        stockout._with_outcomes(long_staging, 7200).rows().rdd.getNumPartitions() == 12
    )


def test_station_exceeding_rows_per_task_is_split_regardless_of_row_share(long_staging):
    session = long_staging.sparkSession
    session.conf.set(MAX_GROUP_ROWS_SETTING, "1000")
    session.conf.set(TASK_ROWS_SETTING, "2000")
    skewed_df = long_staging.withColumn(
        "station_id", F.expr("IF(int(station_id) < 5, 'shared', station_id)")
    )
    group_sizes_df = (
        Timeline.of(skewed_df, STATION_KEY).ordinary.groupBy(*STATION_KEY).count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] == READINGS // STATIONS


def test_temp_lake_shuffles_only_to_avoid_small_files(spark, tmp_path):
    for row_count, expected_file_count in ((READINGS, SCANS), (100, 1)):
        lake_df = spark.range(0, row_count, 1, SCANS).crossJoin(
            F.broadcast(make_df(spark, LAKE_SCHEMA, [lake_row()]))
        )
        lake_df.drop("id").write.parquet(f"{tmp_path}/{row_count}/lake_rows.parquet")
        lake_path = create_temp_lake(spark, f"{tmp_path}/{row_count}")
        assert (
            read_lake(spark, lake_path).count(),
            len(list_lake_files(spark, lake_path)),
        ) == (row_count, expected_file_count)


def test_velocity_shuffles_readings_without_station_names(long_staging, monkeypatch):
    shuffled_dfs = []
    original_repartition = timeline._dealt_by_key

    def repartition_spy(df, *args):
        shuffled_dfs.append(df.select(F.to_json(F.struct("*")).alias("row")))
        return original_repartition(df, *args)

    monkeypatch.setattr(timeline, "_dealt_by_key", repartition_spy)
    assert (
        station_velocity(long_staging.withColumn("name", F.lit("Old Quay"))).count()
        == 2 * STATIONS
    )
    assert [df.filter("row LIKE '%Old Quay%'").count() for df in shuffled_dfs] == [
        STATIONS
    ]


@pytest.mark.parametrize("key", [STATION_ID_KEY, STATION_KEY])
def test_velocity_is_unchanged_when_names_are_shuffled_separately(spark, key):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set(MAX_GROUP_ROWS_SETTING, "100")
    session.conf.set(TASK_ROWS_SETTING, "200")
    rows = [
        reading(
            rng.choice(["hot", "hot", "hot", "hot", None, "X", "Y", "Z"]),
            f"2025-04-0{rng.randint(1, 3)} 0{rng.randint(7, 9)}:00",
            rng.choice([None, 0, 3, 8]),
            name=rng.choice([None, "X", "Y"]),
            city=rng.choice([None, "X"]),
            latitude=rng.choice([None, 1.0, 2.0]),
        )
        for _ in range(500)
    ]
    staged_df = make_df(session, STAGING_SCHEMA, rows + rows[:20])
    daily_groups = station_deltas(staged_df, key).groupBy(
        *STATION_NAME_KEY, period_start("reported_at", DAY)
    )
    actual_df = station_velocity(staged_df, key).drop("total_velocity")
    assert Counter(actual_df.collect()) == Counter(
        daily_groups.sum("rentals", "returns").collect()
    )
