"""Tests for feed validation and normalization. The malformed payloads are synthetic test data."""

import json

from spokehouse.functions.times import parse_timestamp, repair_timestamp
from spokehouse.functions import json_values
from spokehouse.operators import feed
from spokehouse.schemas import PAYLOADS_SCHEMA
from tests.builders import (
    MISSING,
    at,
    body,
    make_df,
    location,
    payload,
    station,
    vehicle,
)
from tests.comparing import to_sorted_tuples


def _make_payloads_df(spark, bodies):
    return make_df(
        spark,
        PAYLOADS_SCHEMA,
        [payload(payload_id, text) for payload_id, text in enumerate(bodies)],
    )


def _collect_in_payload_order(df, column):
    return [value for _, value in to_sorted_tuples(df, "payload_id", column)]


def test_validation_reports_first_error(spark):
    cases = [
        (
            body(station(free_bikes=" 7 ", latitude="50.5", empty_slots=None)),
            "valid",
            None,
        ),
        (
            body(station(free_bikes=7.0, timestamp="n/a", unknown=[]), vehicles=None),
            "valid",
            None,
        ),
        (
            body(
                station(extra={"payment-terminal": None, "payment_terminal": "maybe"})
            ),
            "valid",
            None,
        ),
        (body(), "valid", None),
        (None, "no_body", "the fetch returned no body"),
        ("", "malformed", "the body is not JSON"),
        (body() + "}", "malformed", "the body is not JSON"),
        ('{"network": 7}', "no_network", "the body has no network object"),
        (
            body(location=location(city=7)),
            "bad_network",
            "network.location.city must be a string",
        ),
        (body(stations=None), "bad_network", "network.stations must be an array"),
        (body(vehicles={}), "bad_network", "network.vehicles must be an array"),
        (body(station(), None), "bad_station", "stations[1] must be an object"),
        (
            body(station(free_bikes=7.5)),
            "bad_station",
            "stations[0].free_bikes must be an integer",
        ),
        (
            body(station(extra={"uid": 7})),
            "bad_station",
            "stations[0].extra.uid must be a string",
        ),
        (
            body(vehicles=[vehicle(id=MISSING)]),
            "bad_vehicle",
            "vehicles[0].id must be a string",
        ),
    ]
    bodies, verdicts, details = zip(*cases)
    validated_df = feed.validate_payloads(_make_payloads_df(spark, bodies))
    assert _collect_in_payload_order(validated_df, "verdict") == list(verdicts)
    assert _collect_in_payload_order(validated_df, "detail") == list(details)


def test_capacity_is_declared_or_inferred(spark):
    extras = [
        {"slots": slots} for slots in (12, "12", " 12 ", 12.0, 0, "12.5", "n/a", None)
    ] + [{}]
    snapshots_df = feed.normalize(
        _make_payloads_df(spark, [body(station(extra=extra)) for extra in extras])
    )
    assert _collect_in_payload_order(snapshots_df, "slots") == [
        12,
        12,
        12,
        12,
        0,
        10,
        10,
        10,
        10,
    ]


def test_extra_is_normalized_to_declared_schema(spark):
    raw_extra = {
        "renting": 1.0,
        "ebikes": "3",
        "has_ebikes": "YES",
        "payment-terminal": 0,
        "address": "x",
    }
    bodies = [body(station(extra=extra)) for extra in (raw_extra, {}, None, MISSING)]
    populated_json, empty_json, *missing_extras = _collect_in_payload_order(
        feed.normalize(_make_payloads_df(spark, bodies)), "extra"
    )
    assert list(json.loads(empty_json).values()) == [None] * 10
    expected_fields = {
        "renting": 1,
        "ebikes": "3",
        "has_ebikes": True,
        "payment_terminal": False,
    }
    assert populated_json == json.dumps(
        json.loads(empty_json) | expected_fields, separators=(",", ":")
    )
    assert missing_extras == [None, None]


def test_timestamps_are_repaired_then_parsed_strictly(spark):
    expected = {
        "2025-04-05T07:00:00+00:00Z": at("2025-04-05 07:00"),
        "2025-04-05T07:00:00.000001+02:00": at("2025-04-05 05:00:00.000001"),
        "2025-04-05 07:00:00": at("2025-04-05 07:00"),
        "2025-04-05T07:00:00-05:00Z": None,
        "2025-02-30T07:00:00Z": None,
        "0000-01-01T00:00:00Z": None,
        "2025": None,
    }
    df = make_df(spark, "text string", [{"text": text} for text in expected])
    assert (
        dict(
            to_sorted_tuples(
                df.select("text", parse_timestamp(repair_timestamp(df.text)))
            )
        )
        == expected
    )


def test_body_with_forged_end_sentinel_is_malformed(spark):
    forged_body = f'{body(station())},"{json_values._END_SENTINEL}"'
    validated_df = feed.validate_payloads(
        make_df(spark, PAYLOADS_SCHEMA, [payload(1, forged_body)])
    )
    assert to_sorted_tuples(validated_df, "verdict") == [("malformed",)]
