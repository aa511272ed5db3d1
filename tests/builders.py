"""Builders for test rows and documents with valid defaults, so tests specify only relevant fields."""

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sentinel for a key that should be omitted from a document.
MISSING = object()


def at(text: str) -> dt.datetime:
    """Parse an ISO timestamp to a UTC datetime, assuming UTC if it has no offset."""
    timestamp = dt.datetime.fromisoformat(text)
    return (
        timestamp.astimezone(dt.UTC)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=dt.UTC)
    )


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def _apply_overrides(defaults: dict, overrides: dict) -> dict:
    return {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not MISSING
    }


def reading(station_id="A", time="2025-04-01 08:00", free_bikes=5, **overrides) -> dict:
    """Build a station reading row for staging or the store."""
    timestamp = at(time) if isinstance(time, str) else time
    defaults = {
        "station_id": station_id,
        "name": station_id,
        "city": "X",
        "latitude": 50.111,
        "longitude": 8.681,
        "free_bikes": free_bikes,
        "empty_slots": 10 - (free_bikes or 0),
        "slots": 10,
        "reported_at": timestamp,
        "ingestion_timestamp": timestamp,
    }
    return defaults | overrides


def lake_row(
    station_id="A", time="2025-04-01T08:00:00Z", free_bikes=5, **overrides
) -> dict:
    timestamps = {"reported_at": time, "ingestion_timestamp": "2025-04-01T08:30:00Z"}
    return (
        reading(station_id, free_bikes=free_bikes)
        | timestamps
        | {"folder": "2025/04/01"}
        | overrides
    )


def batch_row(
    arrival_id, batch_id, station_id="A", time="2025-04-01T08:00:00Z", **overrides
) -> dict:
    batch_fields = {"arrival_id": arrival_id, "batch_id": batch_id, "reported_at": time}
    return reading(station_id) | batch_fields | overrides


def station(**overrides) -> dict:
    defaults = {
        "id": "A",
        "name": "Alpha",
        "latitude": 50.111,
        "longitude": 8.681,
        "timestamp": "2025-04-05T07:00:00+00:00Z",
        "free_bikes": 8,
        "empty_slots": 2,
    }
    return _apply_overrides(defaults, overrides)


def vehicle(**overrides) -> dict:
    defaults = {
        "id": "v",
        "latitude": 50.12,
        "longitude": 8.69,
        "timestamp": "2025-04-05T07:00:00Z",
    }
    return _apply_overrides(defaults, overrides)


def location(**overrides) -> dict:
    return _apply_overrides(
        {"city": "X", "country": "QX", "latitude": 50.1, "longitude": 8.7}, overrides
    )


def summary(**overrides) -> dict:
    defaults = {
        "id": "net",
        "name": "Net",
        "href": "/net",
        "company": ["Co"],
        "location": location(),
    }
    return _apply_overrides(defaults, overrides)


def body(*listed, **overrides) -> str:
    return json.dumps({"network": summary(**{"stations": list(listed)} | overrides)})


def payload(
    payload_id, response_body, run_id=1, network_id="net", time="2025-04-05 07:30"
) -> dict:
    ids = {"payload_id": payload_id, "run_id": run_id, "network_id": network_id}
    return ids | {"fetched_at": at(time), "body": response_body}


def message(
    offset, op="c", row=None, sent="2025-04-03 07:00", table="stations", **overrides
) -> dict:
    """Build a CDC message for ``row``, a dictionary from ``lake_row``."""
    row = row and {name: value for name, value in row.items() if name != "folder"}
    envelope = {
        "before": row if op == "d" else None,
        "after": None if op == "d" else row,
        "source": {"schema": "bikeshare", "table": table},
        "op": op,
        "ts_ms": int(at(sent).timestamp() * 1000),
    }
    key = {
        name: (row or {}).get(name) for name in ("city", "station_id", "reported_at")
    }
    return {
        "msg_offset": offset,
        "topic": "changes",
        "msg_key": json.dumps({"schema": {}, "payload": key}),
        "msg_value": json.dumps(
            {"schema": {}, "payload": _apply_overrides(envelope, overrides)}
        ),
        "sent_at": at(sent),
    }


def append_parquet_file(folder: Path, schema: StructType, rows: list[dict]) -> None:
    """Write ``rows`` to a new Parquet file in ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
