"""Tests for the marts using small inputs with hand-calculated expected results."""

import datetime as dt

import pytest

from spokehouse.operators import marts
from spokehouse.schemas import STAGING_SCHEMA, STATION_KEY
from tests.builders import at, make_df, reading
from tests.comparing import to_records, to_sorted_tuples

MONDAY = dt.date(2024, 1, 8)


def day(day_of_month: int) -> dt.datetime:
    return at(f"2024-01-{day_of_month:02d}")


@pytest.fixture(scope="module")
def staged(spark):
    nearby_coords = {"latitude": 50.114, "longitude": 8.684}
    rows = [
        reading("A", "2024-01-05 07:00", 8),
        reading("A", "2024-01-05 09:59", 2),
        reading("A", "2024-01-05 10:00", 5),
        reading("A", "2024-01-06 07:00", 4),
        reading("A", "2024-01-08 07:30", 0),
        reading("B", "2024-01-06 07:00", 1, **nearby_coords),
        reading("B", "2024-01-06 08:00", 10, **nearby_coords),
        reading(
            "C",
            "2024-01-01 00:00",
            0,
            city="Y",
            latitude=52.52,
            longitude=13.4,
            empty_slots=0,
            slots=0,
        ),
    ]
    return make_df(spark, STAGING_SCHEMA, rows)


def test_daily_city_metrics_sorted_by_date_descending(staged):
    report = to_records(marts.sort_by_date_desc(marts.daily_city_metrics(staged)))
    assert [tuple(row.values()) for row in report] == [
        ("X", day(8), 1, 0, 10, 0),
        ("X", day(6), 2, 5, 5, 10),
        ("X", day(5), 1, 5, 5, 8),
        ("Y", day(1), 1, 0, 0, 0),
    ]


def test_city_hourly_trends(staged):
    assert to_sorted_tuples(marts.city_hourly_trends(staged)) == [
        ("X", 1, 7, 0, 10),
        ("X", 5, 7, 8, 2),
        ("X", 5, 9, 2, 8),
        ("X", 5, 10, 5, 5),
        ("X", 6, 7, 2.5, 7.5),
        ("X", 6, 8, 10, 0),
        ("Y", 1, 0, 0, 0),
    ]


def test_empty_status_takes_precedence_over_full(staged):
    statuses = to_sorted_tuples(
        marts.station_health_latest(staged), "station_id", "status"
    )
    assert statuses == [("A", "Empty"), ("B", "Full"), ("C", "Empty")]


def test_velocity_attributes_change_to_date_of_later_reading(staged):
    assert to_sorted_tuples(marts.station_velocity(staged).drop("name", "city")) == [
        ("A", day(5), 6, 3, 9),
        ("A", day(6), 1, 0, 1),
        ("A", day(8), 4, 0, 4),
        ("B", day(6), 0, 9, 9),
    ]


def test_commuter_flow_only_counts_changes_within_same_morning(staged):
    assert to_sorted_tuples(
        marts.commuter_flow(staged).drop("name", "city", "latitude", "longitude")
    ) == [
        ("A", 6, 0, "Morning Source (Residential)"),
        ("B", 0, 9, "Morning Sink (Commercial)"),
    ]


def test_station_personas(staged):
    personas_df = marts.station_personas(marts.station_velocity(staged)).drop(
        "name", "city"
    )
    assert to_sorted_tuples(personas_df) == [
        ("A", 6.5, 1, "Commuter"),
        ("B", 0, 9, "Tourist/Recreational"),
    ]


def test_rebalancing_needs_can_count_reading_as_both_empty_and_full(staged):
    needs_df = marts.rebalancing_needs(staged, MONDAY).drop(
        "name", "city", "latitude", "longitude"
    )
    assert to_sorted_tuples(needs_df) == [
        ("A", 5, 1, 0, 20, 0),
        ("B", 2, 0, 1, 0, 50),
        ("C", 1, 1, 1, 100, 100),
    ]


def test_fleet_size_daily(staged):
    assert to_sorted_tuples(marts.fleet_size_daily(staged)) == [
        ("X", day(5), 10, 1),
        ("X", day(6), 20, 2),
        ("X", day(8), 10, 1),
        ("Y", day(1), 0, 1),
    ]


def test_density_percentage_is_null_for_zero_capacity(staged):
    assert to_sorted_tuples(
        marts.neighborhood_density(marts.station_health_latest(staged))
    ) == [
        ("X", 50.11, 8.68, 2, 10, 20, 50),
        ("Y", 52.52, 13.4, 1, 0, 0, None),
    ]


def test_station_anomalies(staged):
    anomalies_df = marts.station_anomalies(
        staged, marts.station_health_latest(staged), MONDAY
    )
    assert to_sorted_tuples(anomalies_df.drop("name", "city")) == [
        pytest.approx(("A", 0, 6, 2.828427, 2.121320))
    ]


def test_grid_rounding_uses_exact_double_value(spark):
    latest_df = make_df(
        spark, STAGING_SCHEMA, [reading(latitude=-0.001, longitude=8.165)]
    )
    assert (
        repr(
            to_sorted_tuples(
                marts.neighborhood_density(latest_df), "grid_lat", "grid_lon"
            )
        )
        == "[(0.0, 8.16)]"
    )


def test_commuter_flow_is_neutral_at_exact_ratio_threshold(spark):
    rows = [
        reading(time=f"2024-01-05 07:{i}0", free_bikes=bikes)
        for i, bikes in enumerate([5, 2, 4])
    ]
    assert to_sorted_tuples(
        marts.commuter_flow(make_df(spark, STAGING_SCHEMA, rows)), "flow_category"
    ) == [("Neutral",)]


def test_zero_variance_baseline_produces_no_anomalies(spark):
    rows = [reading(time=day(n), free_bikes=3) for n in range(1, 8)] + [
        reading(time=day(8), free_bikes=9)
    ]
    staged_df = make_df(spark, STAGING_SCHEMA, rows)
    assert marts.station_anomalies(
        staged_df, marts.station_health_latest(staged_df), MONDAY
    ).isEmpty()


def test_composite_key_separates_cities_sharing_station_id(spark):
    rows = [
        reading(time=day(n), free_bikes=9 * (n % 2), city="XY"[n % 2])
        for n in range(1, 5)
    ]
    staged_df = make_df(spark, STAGING_SCHEMA, rows)
    assert (
        to_sorted_tuples(marts.station_velocity(staged_df), "total_velocity")
        == [(9,)] * 3
    )
    assert (
        to_sorted_tuples(
            marts.station_velocity(staged_df, STATION_KEY), "total_velocity"
        )
        == [(0,)] * 2
    )
    assert marts.station_health_latest(staged_df).count() == 1
    assert marts.station_health_latest(staged_df, STATION_KEY).count() == 2
