"""Streaming views under shuffled arrival and stops in the middle of a micro-batch."""

import datetime as dt
import itertools
import random

import pyarrow.parquet as pq
import pytest

from spokehouse.queries import streams_sql
from spokehouse.schemas import LAKE_SCHEMA, MESSAGES_SCHEMA
from spokehouse.sources.dataset import TABLES, load
from spokehouse.streaming import capture, ingestion, live
from spokehouse.streaming.runner import run_available_now, read_parquet_stream
from tests.builders import at, lake_row, append_parquet_file, message
from tests.comparing import assert_same_rows, read_table, run_sql, to_sorted_tuples
from tests.stops import stop_at_commit

_LAKE, _MESSAGES = "lake_rows", "change_messages"
VIEWS = [
    (capture.Replica, [_MESSAGES], streams_sql.STREAM_CDC_REPLICA),
    (capture.ArchiveAudit, [_MESSAGES, _LAKE], streams_sql.STREAM_ARCHIVE_AUDIT),
    (ingestion.DedupedStaging, [_LAKE], streams_sql.STREAM_STAGE_DEDUPE),
    (live.HealthBoard, [_LAKE], streams_sql.STREAM_STATION_HEALTH),
    (live.CityWindows, [_MESSAGES], streams_sql.STREAM_CITY_WINDOWS),
    (live.RunningVelocity, [_LAKE], streams_sql.STREAM_STATION_VELOCITY),
    (live.AnomalyAlerts, [_LAKE], streams_sql.STREAM_ANOMALY_ALERTS),
    (live.EmptyIncidents, [_LAKE], streams_sql.STREAM_EMPTY_SESSIONS),
]


@pytest.mark.parametrize(
    "kind, inputs, sql", VIEWS, ids=[kind.__name__ for kind, _, _ in VIEWS]
)
def test_arrival_order_and_stops_change_nothing(
    spark, odd_rows, tmp_path, kind, inputs, sql
):
    def run():
        view = kind(spark, str(tmp_path / "view"))
        if kind is capture.Replica:
            view.seed(load(spark, odd_rows, "stored_snapshots"))
        if kind is live.AnomalyAlerts:
            view.learn(load(spark, odd_rows, "staged_readings"), dt.date(2025, 3, 31))
        streams = [
            read_parquet_stream(spark, str(tmp_path / name), TABLES[name])
            for name in inputs
        ]
        run_available_now(view.follow(*streams), str(tmp_path / "checkpoint"))
        return view

    def deliver(half: int) -> None:
        for name in inputs:
            rows = read_table(odd_rows, name)
            random.Random(3).shuffle(rows)
            append_parquet_file(tmp_path / name, TABLES[name], rows[half::2])

    deliver(0)
    run()
    deliver(1)
    with stop_at_commit("/view/", committed=True):
        run()
    assert_same_rows(run().read(), run_sql(sql, odd_rows))


@pytest.mark.parametrize(
    "kind, inputs, late_rows",
    [
        (capture.Replica, [_MESSAGES], 1),
        (capture.ArchiveAudit, [_MESSAGES, _LAKE], 3),
        (ingestion.DedupedStaging, [_LAKE], 1),
        (live.CityWindows, [_MESSAGES], 3),
        (live.RunningVelocity, [_LAKE], 2),
        (live.EmptyIncidents, [_LAKE], 3),
    ],
)
def test_a_batch_writes_only_the_rows_that_it_changes(
    spark, tmp_path, kind, inputs, late_rows
):
    view = kind(spark, str(tmp_path / "view"))
    job = view.follow(
        *(
            read_parquet_stream(spark, str(tmp_path / name), TABLES[name])
            for name in inputs
        )
    )

    def cities_written(rows: list[dict], first_offset: int = 0) -> list[str]:
        before = set((tmp_path / "view").rglob("*.parquet"))
        append_parquet_file(tmp_path / _LAKE, LAKE_SCHEMA, rows)
        append_parquet_file(
            tmp_path / _MESSAGES,
            MESSAGES_SCHEMA,
            [message(n, row=row) for n, row in enumerate(rows, first_offset)],
        )
        run_available_now(job, str(tmp_path / "checkpoint"))
        written = set((tmp_path / "view").rglob("*.parquet")) - before
        return [
            city
            for file in written
            for city in pq.ParquetFile(file).read()["city"].to_pylist()
        ]

    history = [
        lake_row(name, f"2025-04-0{day}T0{hour}:00:00Z", 0, city=city)
        for city, name, day, hour in itertools.product("XY", "AB", (1, 2), (3, 8))
    ]
    assert len(cities_written(history)) >= len(history)
    assert cities_written(history) == []
    assert (
        cities_written([lake_row("A", "2025-04-01T03:10:00Z", 0, city="Y")], 100)
        == ["Y"] * late_rows
    )


def test_a_late_report_unites_two_incidents_across_midnight(spark, tmp_path):
    view = live.EmptyIncidents(spark, str(tmp_path / "view"))
    job = view.follow(read_parquet_stream(spark, str(tmp_path / "lake"), LAKE_SCHEMA))

    def after(*times: str) -> list[tuple]:
        append_parquet_file(
            tmp_path / "lake",
            LAKE_SCHEMA,
            [lake_row(time=f"2025-04-{time}:00Z", free_bikes=0) for time in times],
        )
        run_available_now(job, str(tmp_path / "checkpoint"))
        return to_sorted_tuples(view.read(), "first_empty", "last_empty", "reports")

    evening = at("2025-04-01 23:30")
    night = at("2025-04-02 00:45")
    assert after("01T23:30", "02T00:45") == [(evening, evening, 1), (night, night, 1)]
    assert after("02T00:10", "02T00:45") == [(evening, night, 3)]
