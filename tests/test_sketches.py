"""Tests comparing approximate distinct counts and quantiles with exact results."""

import datetime as dt
from collections import defaultdict

import pytest

from spokehouse.operators import sketches
from spokehouse.queries import reports
from tests.comparing import read_table, to_records, to_sorted_tuples


@pytest.fixture(params=["small_sample", "odd_rows"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_quantiles(row: dict, values: list[float], percentiles: list[int]) -> None:
    assert row["readings"] == len(values)
    for percentile in percentiles:
        estimate = row[f"p{percentile}"]
        assert sum(value < estimate for value in values) <= (
            percentile + 1
        ) / 100 * len(values)
        assert sum(value <= estimate for value in values) >= (
            percentile - 1
        ) / 100 * len(values)


def test_weekly_station_counts(spark, data_dir):
    daily_rows = defaultdict(list)
    for row in read_table(data_dir, "staged_readings"):
        daily_rows[row["city"], row["reported_at"].date()].append(row)
    result = to_records(reports.approx_active_stations(spark, data_dir))
    reading_counts = {(row["city"], row["date"]): row["readings"] for row in result}
    assert reading_counts == {key: len(rows) for key, rows in daily_rows.items()}
    for row in result:
        week_rows = [
            r
            for offset in range(7)
            for r in daily_rows.get(
                (row["city"], row["date"] - dt.timedelta(offset)), []
            )
        ]
        assert row["active_7d"] == len({r["station_id"] for r in week_rows})
        assert row["ever_empty_7d"] == len(
            {r["station_id"] for r in week_rows if r["free_bikes"] == 0}
        )


def test_sketches_have_bounded_size_and_error_at_high_cardinality(spark):
    staged_df = spark.range(300_000).selectExpr(
        "'X' AS city",
        "CAST(id DIV 2 AS STRING) AS station_id",
        "timestamp_seconds(id % 3 * 86400) AS reported_at",
        "CAST(id % 10 AS INT) AS free_bikes",
    )
    daily_df = sketches.daily_station_sketches(staged_df)
    assert all(
        len(sketch) < 2**sketches.SKETCH_BITS + 100
        for (sketch,) in to_sorted_tuples(daily_df, "active")
    )
    weekly_counts = to_sorted_tuples(
        sketches.weekly_station_counts(daily_df).drop("readings")
    )
    *_, active, ever_empty = weekly_counts[-1]
    assert (active, ever_empty) == pytest.approx((150_000, 30_000), rel=0.03)
    repartitioned_daily_df = sketches.daily_station_sketches(
        staged_df.union(staged_df).repartition(7)
    )
    assert (
        to_sorted_tuples(
            sketches.weekly_station_counts(repartitioned_daily_df).drop("readings")
        )
        == weekly_counts
    )


def test_lag_percentiles(spark, data_dir):
    lags = defaultdict(list)
    for row in read_table(data_dir, "staged_readings"):
        for city in (row["city"], None):
            lags[city].append(
                (row["ingestion_timestamp"] - row["reported_at"]).total_seconds()
            )
    result = to_records(reports.approx_lag_percentiles(spark, data_dir))
    assert {row["city"]: row["max_lag"] for row in result} == {
        city: max(v) for city, v in lags.items()
    }
    for row in result:
        _assert_quantiles(row, lags[row["city"]], [50, 90, 99])


def test_fill_bands(spark, data_dir):
    fill_ratios = defaultdict(list)
    for row in read_table(data_dir, "staged_readings"):
        if (
            (row["slots"] or 0) > 0
            and row["free_bikes"] is not None
            and row["free_bikes"] >= 0
        ):
            time = row["reported_at"]
            fill_ratios[row["city"], time.isoweekday() % 7, time.hour].append(
                row["free_bikes"] / row["slots"]
            )
    result = to_records(reports.approx_fill_bands(spark, data_dir))
    assert len(result) == len(fill_ratios)
    for row in result:
        _assert_quantiles(
            row,
            fill_ratios[row["city"], row["day_of_week"], row["hour_of_day"]],
            [10, 50, 90],
        )
