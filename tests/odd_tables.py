"""Small synthetic input tables with ties, nulls, extreme values and malformed records.

Values are sampled from short lists, so duplicate keys and ties are far more common than in real data.
"""

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from spokehouse.sources.dataset import TABLES
from tests import builders as make
from tests.builders import MISSING

_CITIES = ["X", "X", "X", "x", "X ", "Ünïcode 🚲"]
_IDS = ["0", "0", "0", "1", "1 ", "", "B", "～", "🚲"]
_NAMES = ["Alpha"] * 12 + ["alpha", "", 'tab\t"quote"\nline\\', "🚲" * 255]
_COORDINATES = [(50.0 + step / 400, 8.165) for step in range(6)] * 3 + [
    (None, 8.0),
    (0.0, 0.0),
    (-0.001, -0.005),
    (91.0, 8.0),
    (10.0, 179.9995),
    (10.0, -179.9995),
    (math.nan, math.inf),
]
_COUNTS = [0, 0, 0, 0, 1, 2, 3, 7, 12, 20] * 6 + [None] * 4 + [-1, 2**31 - 1, -(2**31)]
_NETWORKS = ["net", "net", "Net", "other", "third"]
_BAD_TIMES = [
    "infinity",
    "",
    "2025",
    "2025-02-30T00:00:00Z",
    "2025-04-01T08:00:00-05:00Z",
    "2025-04-01T08:00:00Z\n",
    " 2025-04-01T08:00:00Z",
    "2025-04-01T08:00:00.1234567Z",
    "2025-04-01T24:00:00Z",
    "2025-04-01T08:00Z",
]
_JSON_VALUES = [
    MISSING,
    None,
    0,
    1,
    7,
    -3,
    7.0,
    7.5,
    1e2,
    3_000_000_000,
    "",
    "7",
    " +12 ",
    "12.5",
    "YES",
    "off",
    'é"\\',
    [],
    ["a", "a"],
    ["a", None],
    [1],
    {},
    {"web": {"b": [1, None], "a": "x"}},
]
_DUPLICATED_READING = make.reading("0", "2025-03-27 08:15", 3)
_BAD_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    "7",
    "[]",
    "{}",
    '{"network": null}',
    '{"network": []}',
    '{"Network": {}}',
    '{"network": {}}',
    make.body()[:-1],
    make.body() + " trailing",
    make.body() + "]",
    "{}, {}",
    "{'network': {}}",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    staged_rows = [_random_reading(rng, "2025-03-23", days=9) for _ in range(1_500)]
    recent_rows = [
        _random_reading(rng, "2025-03-30", days=4) | {"extra": _random_extra_json(rng)}
        for _ in range(500)
    ]
    stored_rows = list(
        {
            (r["city"], r["station_id"], r["reported_at"]): r for r in recent_rows[:200]
        }.values()
    )
    lake_rows = [
        _to_lake_row(rng, row) for row in recent_rows[100:] + staged_rows[-60:]
    ]
    hot_key_rows = [
        make.lake_row("0", f"2025-04-01T08:{minute:02d}:07Z", minute % 7)
        for minute in range(60)
    ]
    duplicates = rng.choices(staged_rows, k=100) + [_DUPLICATED_READING] * 200
    return {
        "staged_readings": staged_rows + duplicates + _alert_threshold_readings(),
        "lake_rows": lake_rows + rng.choices(lake_rows, k=60) + hot_key_rows,
        "stored_snapshots": stored_rows,
        "change_messages": _random_messages(rng, recent_rows[:150]),
        "snapshot_batches": _random_batches(rng, recent_rows[170:230]),
        "feed_payloads": _random_payloads(rng),
        "ingest_runs": _random_runs(rng),
        "default_networks": [
            {"network_id": name} for name in ("net", "absent", " other")
        ],
        "catalog_docs": _random_catalogs(rng),
    }


def write(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write every input table as Parquet, leaving any not in ``tables`` empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make.make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_ids(rng: random.Random, count: int) -> list[int]:
    return [2**62 + offset for offset in rng.sample(range(10 * count), count)]


def _random_timestamp(rng: random.Random, start_date: str, days: int) -> dt.datetime:
    return make.at(start_date) + dt.timedelta(
        days=rng.randrange(days),
        hours=rng.choice([0, 1, 5, 6, 7, 7, 8, 9, 10, 22, 23]),
        minutes=rng.choice([0, 0, 15, 30, 45]),
        microseconds=rng.choice([0, 0, 0, 0, -1, 1]),
    )


def _random_reading(rng: random.Random, start_date: str, days: int) -> dict:
    reported_at = _random_timestamp(rng, start_date, days)
    coordinates = rng.choice(_COORDINATES)
    return make.reading(rng.choice(_IDS), reported_at) | {
        "name": rng.choice(_NAMES),
        "city": rng.choice(_CITIES),
        "latitude": coordinates[0],
        "longitude": coordinates[1],
        "ingestion_timestamp": reported_at
        + dt.timedelta(minutes=rng.choice([-120, 0, 5, 5, 1_620])),
        **{
            name: rng.choice(_COUNTS) for name in ("free_bikes", "empty_slots", "slots")
        },
    }


def _alert_threshold_readings() -> list[dict]:
    """Return station histories that test the alert threshold of two standard deviations.

    The latest count is above the threshold, exactly at it, or follows a zero-variance baseline.
    """
    histories = {
        "beyond": [1, 2, 3, 5],
        "exactly": [1, 2, 3, 4],
        "constant": [2, 2, 2, 9],
    }
    return [
        make.reading(station_id, f"2025-03-{day} 08:00", free_bikes)
        for station_id, counts in histories.items()
        for day, free_bikes in enumerate(counts, 28)
    ]


def _random_timestamp_string(
    rng: random.Random, timestamp: dt.datetime, invalid_rate: float = 0.0
) -> str:
    if rng.random() < invalid_rate:
        return rng.choice(_BAD_TIMES)
    naive = timestamp.replace(tzinfo=None)
    tz = dt.timezone(dt.timedelta(minutes=rng.choice([0, 120, -300, 345])))
    return rng.choice(
        [
            naive.isoformat() + "Z",
            naive.isoformat(" "),
            timestamp.astimezone(tz).isoformat(),
        ]
    )


def _to_lake_row(rng: random.Random, row: dict) -> dict:
    timestamps = {
        name: _random_timestamp_string(rng, row[name], 0.05)
        for name in ("reported_at", "ingestion_timestamp")
    }
    correction = {"free_bikes": rng.choice(_COUNTS)} if rng.random() < 0.2 else {}
    partition = rng.choice(["2025/03/31", "2025/04/01", "2025/04/02", "2025/04/03"])
    return row | timestamps | correction | {"folder": partition}


def _random_extra_json(rng: random.Random) -> str | None:
    fields = {
        "ebikes": rng.choice([None, 0, 1, 2.0, 2.5, "3", " 1 ", "n/a", -1, 99]),
        "payment": rng.choice(
            [None, "key", [], [" Key", "key", "", " ", None, 7], ["CARD", "key\t"]]
        ),
        "payment_terminal": rng.choice([None, True, False, "true", 1]),
    }
    text = json.dumps(fields)
    return rng.choice([text] * 8 + [None, "", "[]", text[:-3], text + "}"])


def _random_messages(rng: random.Random, rows: list[dict]) -> list[dict]:
    messages = []
    for offset in _random_ids(rng, 400):
        row = _to_lake_row(
            rng, rng.choice([row for row in rows if row["longitude"] != math.inf])
        )
        if rng.random() < 0.2:
            row[rng.choice(list(row))] = rng.choice(
                [None, "7", 7.5, 3_000_000_000, [], {}, True]
            )
        sent_at = rng.choice(
            ["2025-04-02 23:59:59.999", "2025-04-03 00:00", "2025-04-03 06:00"]
        )
        overrides = rng.choice(
            [{}] * 20 + [{"ts_ms": MISSING}, {"ts_ms": "9"}, {"source": None}]
        )
        table = rng.choice(["stations"] * 20 + ["Stations", "audit", 7, None])
        op = rng.choice(["c"] * 8 + ["r", "u", "u", "d", "d", "t", None])
        message = make.message(
            offset, op, rng.choice([row] * 20 + [None]), sent_at, table, **overrides
        )
        for field in ("msg_key", "msg_value"):
            text = message[field]
            message[field] = rng.choice(
                [text] * 50 + [None, "", "[]", "7", text[:-1], text + " x"]
            )
        messages.append(message)
    return messages


def _random_batches(rng: random.Random, rows: list[dict]) -> list[dict]:
    invalid_overrides = [
        *(
            {name: None}
            for name in (
                "station_id",
                "name",
                "city",
                "reported_at",
                "ingestion_timestamp",
            )
        ),
        *({"reported_at": text} for text in _BAD_TIMES),
        {"station_id": "x" * 256, "name": "🚲" * 256, "city": "X" + " " * 100},
        {"free_bikes": 2**31, "empty_slots": -(2**31) - 1, "slots": 2**63 - 1},
    ]
    batch_rows = []
    for i, arrival_id in enumerate(_random_ids(rng, 400)):
        row = rng.choice(rows)
        row = row | {
            "reported_at": _random_timestamp_string(rng, row["reported_at"]),
            "arrival_id": arrival_id,
        }
        overrides = invalid_overrides[i] if i < len(invalid_overrides) else {}
        batch_rows.append(row | overrides | {"batch_id": 2**62 + (3 * i) % 40})
    return batch_rows


def _networks_with_each_field_varied() -> list[dict]:
    summary_keys = ("id", "name", "href", "company", "location", "gbfs_href", "ebikes")
    return [
        *({key: value} for key in summary_keys for value in _JSON_VALUES),
        *(
            {"location": make.location(**{key: v})}
            for key in make.location()
            for v in _JSON_VALUES
        ),
    ]


def _bodies_with_each_field_varied() -> list[str]:
    extra_keys = (
        "uid",
        "renting",
        "last_updated",
        "has_ebikes",
        "payment",
        "payment-terminal",
        "payment_terminal",
        "slots",
        "rental_uris",
        "unknown",
    )
    bodies = [
        make.body(make.station(), **overrides)
        for overrides in _networks_with_each_field_varied()
    ]
    for value in _JSON_VALUES:
        bodies += [make.body(stations=value), make.body(vehicles=value)]
        bodies += [
            make.body(make.station(**{key: value}))
            for key in [*make.station(), "extra"]
        ]
        bodies += [
            make.body(vehicles=[make.vehicle(**{key: value})])
            for key in ("id", "extra", "kind")
        ]
        if value is not MISSING:
            extras = [{key: value} for key in extra_keys]
            extras.append({"payment-terminal": value, "payment_terminal": "maybe"})
            bodies += [
                make.body(make.station(), make.station(extra=extra)) for extra in extras
            ]
    return bodies


def _random_valid_body(rng: random.Random) -> str:
    def make_observation(**fields) -> dict:
        latitude = rng.choice([50.0 + rng.randrange(40) / 4_000] * 12 + [50.1, 0, 95.0])
        timestamp = _random_timestamp_string(
            rng, _random_timestamp(rng, "2025-04-06", days=2), 0.01
        )
        return {"latitude": latitude, "longitude": 8.0, "timestamp": timestamp} | fields

    stations = [
        make.station(
            **make_observation(id=rng.choice(_IDS), free_bikes=rng.randrange(4))
        )
        for _ in range(rng.randrange(6))
    ]
    vehicle_ids = [
        f"v{max(rng.randrange(-12, 25), 0)}" for _ in range(rng.randrange(8))
    ]
    vehicles = [
        make.vehicle(**make_observation(id=vehicle_id)) for vehicle_id in vehicle_ids
    ]
    text = make.body(
        *stations, vehicles=vehicles, location=make.location(city=rng.choice(_CITIES))
    )
    return text.replace(
        "vehicles",
        rng.choice(["vehicles", "vehicles", r"v\u0065hicles", r"vehicle\u0073"]),
    )


def _random_payloads(rng: random.Random) -> list[dict]:
    valid_cases = [(_random_valid_body(rng), rng.randrange(30)) for _ in range(150)]
    edge_cases = [
        (text, rng.randrange(25, 300))
        for text in _BAD_BODIES + _bodies_with_each_field_varied()
    ]
    return [
        make.payload(
            payload_id,
            text,
            2**62 + run,
            rng.choice(_NETWORKS),
            f"2025-04-07 0{run % 10}:00",
        )
        for payload_id, (text, run) in zip(
            _random_ids(rng, len(valid_cases + edge_cases)), valid_cases + edge_cases
        )
    ]


def _random_runs(rng: random.Random) -> list[dict]:
    network_lists = [
        None,
        "",
        " , ,",
        "net",
        "net,other,third",
        " net ,\tNet\n,,net",
        " other,unknown",
    ]
    return [
        {
            "run_id": 2**62 + run,
            "started_at": _random_timestamp(rng, "2025-04-06", 2),
            "networks": rng.choice(network_lists),
        }
        for run in range(2, 280)
    ]


def _random_catalogs(rng: random.Random) -> list[dict]:
    def make_entry() -> dict:
        return make.summary(
            id=rng.choice(_NETWORKS),
            company=rng.choice(["A, B", ["A, B"], ["A", "B"], []]),
            ebikes=rng.choice([MISSING, None, False, "no", 1]),
            location=make.location(
                city=rng.choice(_CITIES[:-1]), country=rng.choice(["QX", "QY"])
            ),
        )

    network_lists = [[make_entry() for _ in range(rng.randrange(4))] for _ in range(60)]
    network_lists += [
        [make_entry(), make.summary(**overrides)]
        for overrides in _networks_with_each_field_varied()
    ]
    bodies = [
        json.dumps({"networks": networks})
        for networks in [*network_lists, [make_entry(), None], None, {}]
    ]
    bodies += _BAD_BODIES
    return [
        {
            "catalog_id": catalog_id,
            "fetched_at": _random_timestamp(rng, "2025-04-06", 1),
            "body": text,
        }
        for catalog_id, text in zip(_random_ids(rng, len(bodies)), bodies)
    ]
