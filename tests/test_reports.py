"""Boundary tests for reports and audits using small inputs with hand-calculated expected results."""

import datetime as dt
import json

import pytest

from spokehouse.operators import (
    activity,
    audits,
    availability,
    extras,
    feed,
    feed_health,
)
from spokehouse.schemas import (
    BATCHES_SCHEMA,
    CATALOG_DOCS_SCHEMA,
    LAKE_SCHEMA,
    MESSAGES_SCHEMA,
    PAYLOADS_SCHEMA,
    STAGING_SCHEMA,
    STORE_SCHEMA,
)
from tests.builders import (
    at,
    batch_row,
    body,
    make_df,
    lake_row,
    location,
    message,
    payload,
    reading,
    station,
    summary,
)
from tests.comparing import to_sorted_tuples


def april(day: int) -> dt.date:
    return dt.date(2025, 4, day)


def clock(time: str, day: int = 1) -> dt.datetime:
    return at(f"{april(day)} {time}")


def make_reading_series(
    station_id: str, bikes_by_time: dict[str, int | None], day: int = 1, **overrides
) -> list[dict]:
    return [
        reading(station_id, clock(time, day), bikes, **overrides)
        for time, bikes in bikes_by_time.items()
    ]


def make_catalog_df(spark, *snapshots: list[dict]):
    rows = [
        {
            "catalog_id": day,
            "fetched_at": clock("00:00", day),
            "body": json.dumps({"networks": networks}),
        }
        for day, networks in enumerate(snapshots, 1)
    ]
    return feed.network_catalog(make_df(spark, CATALOG_DOCS_SCHEMA, rows))


@pytest.fixture
def staged(spark):
    return lambda rows: make_df(spark, STAGING_SCHEMA, rows)


def test_network_growth_starts_from_initial_count_and_ignores_future_timestamps(staged):
    days_by_station = {
        "stays": (1, 5),
        "closes": (1, 2),
        "pauses": (1, 3),
        "opens": (2, 5),
    }
    rows = [
        reading(station_id, clock("08:00", day))
        for station_id, days in days_by_station.items()
        for day in days
    ]
    rows.append(reading("stays", "2099-01-01", ingestion_timestamp=clock("09:00", 2)))
    assert to_sorted_tuples(availability.network_growth(staged(rows))) == [
        ("X", april(1), 3, 0, 0, 3),
        ("X", april(2), 0, 1, 0, 4),
        ("X", april(3), 0, 0, 1, 3),
    ]


def test_clock_offsets_exclude_stalled_stations(staged):
    poll_times = [clock(f"0{hour}:00", 4) for hour in (1, 2, 3)]
    offsets = {"ahead": 120, "behind": -31, "within tolerance": -30}
    rows = [
        reading(
            station_id,
            poll_time + dt.timedelta(minutes=minutes),
            ingestion_timestamp=poll_time,
        )
        for station_id, minutes in offsets.items()
        for poll_time in poll_times
    ]
    rows += [
        reading("stalled", clock("01:00"), ingestion_timestamp=poll_time)
        for poll_time in poll_times
    ]
    assert to_sorted_tuples(audits.clock_offsets(staged(rows))) == [
        ("X", "ahead", 3, 120.0),
        ("X", "behind", 3, -31.0),
    ]


def test_reporting_gap_must_exceed_ninety_minutes(staged):
    rows = make_reading_series(
        "A", {"00:00": 1, "01:30": 1, "03:01": 1, "06:01": 1}
    ) + make_reading_series("B", {"02:46": 1, "03:15": 1})
    assert to_sorted_tuples(availability.reporting_gaps(staged(rows))) == [
        ("X", "A", clock("01:30"), clock("03:01"), 91.0, False),
        ("X", "A", clock("03:01"), clock("06:01"), 180.0, True),
    ]


def test_reading_interval_is_capped_at_six_hours_and_split_at_midnight(staged):
    rows = make_reading_series("A", {"10:00": 10, "22:00": 0}) + make_reading_series(
        "A", {"04:00": None, "05:00": 4}, day=2
    )
    assert to_sorted_tuples(availability.time_weighted_availability(staged(rows))) == [
        ("X", "A", april(1), 480.0, 7.5, 120.0, 360.0),
        ("X", "A", april(2), 240.0, 0.0, 240.0, 0.0),
    ]


def test_timeline_expires_readings_after_six_hours(staged):
    timeline = to_sorted_tuples(
        availability.docked_bikes_timeline(
            staged(
                make_reading_series("A", {"00:00": 3})
                + make_reading_series("B", {"00:01": 2})
            )
        )
    )
    assert len(timeline) == 13
    assert [timeline[0], *timeline[-2:]] == [
        ("X", clock("00:00"), 1, 3, 2),
        ("X", clock("05:30"), 2, 5, 0),
        ("X", clock("06:00"), 1, 2, 3),
    ]


def test_stockout_episode_ends_on_status_change(staged):
    rows = make_reading_series(
        "A", {"01:00": 0, "09:00": 0, "09:30": 10, "10:00": None, "11:00": 0}
    )
    assert to_sorted_tuples(availability.stockout_episodes(staged(rows))) == [
        ("X", "A", clock("01:00"), "Empty", clock("09:30"), 2, 510.0),
        ("X", "A", clock("09:30"), "Full", clock("10:00"), 1, 30.0),
        ("X", "A", clock("11:00"), "Empty", None, 1, None),
    ]


def test_station_history_creates_new_version_when_name_reverts(staged):
    names_by_time = {"01:00": "Old", "02:00": "Old", "03:00": "old", "04:00": "Old"}
    rows = [
        reading(time=clock(time), name=name) for time, name in names_by_time.items()
    ]
    history_df = availability.station_history(
        staged([*rows, reading(time=clock("01:30"), slots=None)])
    )
    assert to_sorted_tuples(history_df, "version", "name", "valid_to", "readings") == [
        (1, "Old", clock("03:00"), 2),
        (2, "old", clock("04:00"), 1),
        (3, "Old", None, 1),
    ]


def test_truck_visit_requires_five_bikes_and_third_of_capacity_within_one_hour(staged):
    rows = make_reading_series(
        "A", {"01:00": 0, "02:00": 5, "02:30": 9, "03:31": 0}, slots=15
    )
    rows += make_reading_series(
        "B", {"01:00": 0, "01:30": 5}, slots=16
    ) + make_reading_series("C", {"01:00": 9, "01:10": -1, "01:20": 1})
    assert to_sorted_tuples(activity.truck_visits(staged(rows))) == [
        ("X", "A", clock("02:00"), 5, True),
        ("X", "C", clock("01:20"), -8, False),
    ]


def test_activity_across_week_boundary_is_attributed_to_new_week(staged):
    bike_deltas = {"A": 1, "B": 1, "C": 1, "D": 1, "E": 1, "F": 5, "G": 0}
    rows = [reading(station_id, clock("23:59", 6), 0) for station_id in bike_deltas]
    rows += [
        reading(station_id, clock("00:00", 7), bikes)
        for station_id, bikes in bike_deltas.items()
    ]
    assert to_sorted_tuples(activity.busiest_stations(staged(rows))) == [
        ("X", april(7), 1, "F", 5, 50.0),
        *(
            ("X", april(7), rank, station_id, 1, 10.0)
            for rank, station_id in enumerate("ABCD", 2)
        ),
    ]


def test_activity_trend_excludes_missing_dates(staged):
    rows = (
        make_reading_series("A", {"01:00": 10, "02:00": 8})
        + make_reading_series("A", {"01:00": 4}, 7)
        + make_reading_series("A", {"01:00": 1}, 8)
    )
    assert to_sorted_tuples(activity.city_activity_trend(staged(rows))) == [
        ("X", april(1), 2, 2.0, None),
        ("X", april(7), 4, 3.0, None),
        ("X", april(8), 3, 3.5, 50.0),
    ]


def test_local_morning_window_follows_daylight_saving_time(staged):
    counts = {"05:00": 10, "06:00": 9, "07:59": 6, "08:59": 1}
    rows = [
        reading(str(day), f"2025-03-{day} {time}", bikes)
        for day in (29, 30)
        for time, bikes in counts.items()
    ]
    flow_df = activity.commuter_flow_local(staged(rows), "Europe/Berlin")
    assert to_sorted_tuples(
        flow_df, "station_id", "mornings", "total_morning_rentals"
    ) == [("29", 1, 8), ("30", 1, 4)]


def test_anomaly_backtest_baseline_uses_only_earlier_dates(staged):
    rows = make_reading_series(
        "A", {"08:00": 4, "08:20": 5, "08:40": 6}
    ) + make_reading_series("A", {"08:00": 7, "08:30": 8, "09:00": 0}, 2)
    assert to_sorted_tuples(activity.anomaly_backtest(staged(rows))) == [
        ("X", "A", april(2), 2, 1, pytest.approx(3))
    ]


def test_country_rollup_uses_latest_catalog(spark, staged):
    catalog_df = make_catalog_df(
        spark, [summary(location=location(country="Old"))], [summary()]
    )
    rollup_df = activity.country_rollup(
        staged(
            make_reading_series("A", {"01:00": 0, "02:00": 4}) + [reading(city="Y")]
        ),
        catalog_df,
    )
    assert to_sorted_tuples(
        rollup_df.filter("level IN ('country', 'all')").drop("city", "date")
    ) == [
        ("all", None, 3, 2, 3.0, pytest.approx(100 / 3)),
        ("country", "QX", 2, 1, 2.0, 50.0),
        ("country", "unknown", 1, 1, 5.0, 0.0),
    ]


def test_reading_quality_counts_violations_per_check(staged):
    rows = [reading("twice")] * 2 + [
        reading("conflict"),
        reading("conflict", slots=None),
    ]
    rows += [
        reading("negative", free_bikes=-1),
        reading("over", slots=9),
        reading("pole", latitude=90.0),
    ]
    rows += [
        reading("nowhere", latitude=0.0, longitude=0.0),
        reading("early", ingestion_timestamp=clock("07:59")),
    ]
    assert to_sorted_tuples(audits.reading_quality(staged(rows))) == [
        ("X", april(1), 9, 2, 1, 1, 1, 1, 1, 1)
    ]


def test_reconciliation_normalizes_timezone_offsets(spark):
    store_df = make_df(
        spark, STORE_SCHEMA, [reading("same"), reading("differs"), reading("stored")]
    )
    rows = [
        lake_row("same", "2025-04-01T10:00:00+02:00"),
        lake_row("same", free_bikes=1),
    ]
    rows += [
        lake_row("differs", free_bikes=1),
        lake_row("archived"),
        lake_row("stored", "infinity"),
    ]
    assert to_sorted_tuples(
        audits.store_lake_reconcile(store_df, make_df(spark, LAKE_SCHEMA, rows))
    ) == [("X", april(1), 1, 1, 1, 1, 1)]


def test_late_row_audit_counts_row_at_watermark_as_skipped(spark, staged):
    rows = [
        lake_row("A"),
        lake_row("B"),
        lake_row("B"),
        lake_row("C", "2025-04-01T08:00:00.000001Z"),
    ]
    audit_df = audits.late_row_audit(
        make_df(spark, LAKE_SCHEMA, rows), staged([reading("A")])
    )
    assert to_sorted_tuples(audit_df) == [("X", "2025/04/01", 4, 3, 1, clock("08:00"))]


def test_station_id_collision_inflates_activity(staged):
    rows = (
        make_reading_series("1", {"01:00": 1, "02:00": 2})
        + make_reading_series("1", {"01:00": 9, "03:00": 9}, city="Y")
        + [reading("2")]
    )
    assert to_sorted_tuples(audits.station_id_collisions(staged(rows))) == [
        ("1", 2, 4, 1, 22, 1)
    ]


def test_stalled_station_requires_four_distinct_batches(spark):
    station_batches = [
        ("A", 1),
        ("A", 2),
        ("A", 3),
        ("A", 4),
        ("B", 1),
        ("B", 2),
        ("B", 3),
        ("B", 3),
    ]
    rows = [
        batch_row(
            arrival_order,
            batch_id,
            station_id,
            ingestion_timestamp=clock(f"1{batch_id}:00"),
        )
        for arrival_order, (station_id, batch_id) in enumerate(station_batches)
    ]
    assert to_sorted_tuples(
        audits.stalled_stations(make_df(spark, BATCHES_SCHEMA, rows))
    ) == [("X", "A", clock("08:00"), 4, clock("11:00"), clock("14:00"), 360.0)]


def test_duplicate_message_is_counted_in_hour_of_redelivery(spark):
    original = message(1, row=lake_row(), sent="2025-04-03 07:59")
    rows = [
        original,
        original | {"msg_offset": 6, "sent_at": clock("08:00", 3)},
        message(2, "d", lake_row()),
    ]
    rows += [
        message(3) | {"msg_value": None},
        message(4, table="other"),
        message(5) | {"msg_value": "{"},
    ]
    assert to_sorted_tuples(
        audits.change_stream_health(make_df(spark, MESSAGES_SCHEMA, rows))
    ) == [
        (clock("07:00", 3), 1, 1, 1, 1, 1, 0.0, 0.0, 0),
        (clock("08:00", 3), 1, 0, 0, 0, 0, 60.0, 60.0, 1),
    ]


def test_city_matching_ignores_case_and_whitespace_but_not_accents(staged):
    rows = [reading(city=city) for city in ("Köln", "Köln", " köln", "Koln")]
    assert to_sorted_tuples(audits.city_spellings(staged(rows))) == [
        ("Köln", " köln", 1, 1),
        ("Köln", "Köln", 2, 1),
    ]


def test_data_freshness_reports_lag_per_pipeline_stage(spark, staged):
    store_df = make_df(
        spark, STORE_SCHEMA, [reading("A", clock("09:00")), reading("B")]
    )
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        [message(1, row=lake_row()), message(2, "d", lake_row("B"))],
    )
    lake_df = make_df(spark, LAKE_SCHEMA, [lake_row(ingestion_timestamp="infinity")])
    assert to_sorted_tuples(
        audits.data_freshness(store_df, messages_df, lake_df, staged([reading()]))
    ) == [
        ("X", "lake", 0, None, None, None),
        ("X", "staging", 1, clock("08:00"), clock("08:00"), 60.0),
        ("X", "store", 2, clock("09:00"), clock("09:00"), 0.0),
        ("X", "topic", 1, clock("08:00"), clock("08:30"), 30.0),
    ]


def test_ebike_share_excludes_invalid_counts_and_counts_above_free_bikes(spark):
    rows = [
        lake_row(extra=json.dumps({"ebikes": value}))
        for value in (5, "1", 6, -1, 1.5, None)
    ]
    assert to_sorted_tuples(extras.ebike_share(make_df(spark, LAKE_SCHEMA, rows))) == [
        ("X", april(1), 6, 2, 6, 10, 60.0)
    ]


def test_payment_coverage_uses_latest_reading_per_station(spark):
    rows = [
        reading("A", clock("07:00"), extra='{"payment": ["cash"]}'),
        reading(
            "A", extra='{"payment": [" Card", "card", ""], "payment_terminal": true}'
        ),
        reading("B", extra=None),
    ]
    assert to_sorted_tuples(
        extras.payment_coverage(make_df(spark, STORE_SCHEMA, rows))
    ) == [("X", "card", 1, 1, 50.0)]


def test_outage_ends_at_next_valid_response(spark):
    bodies = [None, "<html>", body(), body(station(id=7))]
    rows = [
        payload(hour, text, time=f"2025-04-01 0{hour}:00")
        for hour, text in enumerate(bodies)
    ]
    assert to_sorted_tuples(
        feed_health.network_outages(make_df(spark, PAYLOADS_SCHEMA, rows))
    ) == [
        ("net", 0, clock("00:00"), 2, clock("02:00")),
        ("net", 3, clock("03:00"), 1, None),
    ]


def test_schema_drift_distinguishes_numeric_strings_from_numbers(spark):
    response_body = body(
        station(free_bikes="8", extra={"helmets": None}), station(), station()
    )
    drift_df = feed_health.schema_drift(
        make_df(spark, PAYLOADS_SCHEMA, [payload(1, response_body)])
    )
    filtered_df = drift_df.filter("field IN ('free_bikes', 'helmets')").drop(
        "network_id", "first_seen", "last_seen"
    )
    assert to_sorted_tuples(filtered_df) == [
        ("extra", "helmets", "null", 1, False),
        ("station", "free_bikes", "number", 2, True),
        ("station", "free_bikes", "string", 1, True),
    ]


def test_catalog_changes_ignore_missing_network_and_company_as_string(spark):
    catalog_df = make_catalog_df(
        spark,
        [summary()],
        [],
        [summary(company="Co")],
        [summary(name="New", ebikes=False)],
    )
    assert to_sorted_tuples(
        feed_health.catalog_changes(catalog_df),
        "catalog_id",
        "change",
        "changed_fields",
    ) == [
        (1, "added", []),
        (4, "changed", ["ebikes", "name"]),
    ]
