"""DuckDB SQL for change data capture (CDC)."""

from spokehouse.queries.inputs_sql import (
    KEY,
    STORE_COLUMNS,
    instant,
    is_number,
    json_field,
    parsed,
    string,
    json_text,
    as_bigint,
)

_CAPTURE_START = "TIMESTAMPTZ '2025-04-03 06:00:00+00'"
_FOLDER_EXPR = "strftime(sent_at, '%Y/%m/%d') AS folder"
_STORE_COLUMN_NAMES = [name.strip() for name in STORE_COLUMNS.split(",")]


def _row_field(name: str) -> str:
    value = json_field("sent", name)
    if name in ("latitude", "longitude"):
        return f"CASE WHEN {is_number(value)} THEN try_cast({json_text(value)} AS DOUBLE) END"
    if name in ("free_bikes", "empty_slots", "slots"):
        return f"try_cast({as_bigint(value)} AS INTEGER)"
    return string(value)


DECODED_MESSAGES = f"""
SELECT *, {instant("reported_at")} AS instant, coalesce(
    source_table = 'stations' AND op IN ('r', 'c', 'u', 'd')
    AND city IS NOT NULL AND station_id IS NOT NULL AND instant IS NOT NULL, false) AS is_change
FROM (SELECT *, {", ".join(f"{_row_field(name)} AS {name}" for name in _STORE_COLUMN_NAMES)}
      FROM (SELECT *, {string(json_field("envelope", "op"))} AS op,
                   {string(json_field("envelope", "source", "table"))} AS source_table,
                   {as_bigint(json_field("envelope", "ts_ms"))} AS ts_ms,
                   if(op = 'd', {json_field("envelope", "before")}, {json_field("envelope", "after")}) AS sent
            FROM (SELECT *, {json_field(parsed("msg_value"), "payload")} AS envelope
                  FROM change_messages)))"""

STATION_CHANGES = (
    f"WITH decoded AS MATERIALIZED ({DECODED_MESSAGES}) FROM decoded WHERE is_change"
)

# Excludes the two serialized message columns, whose JSON key order and whitespace are unspecified.
SNAPSHOT_FIELDS = f"""
SELECT 'r' AS op, epoch_ms({_CAPTURE_START}) AS ts_ms, {STORE_COLUMNS}
FROM (SELECT * REPLACE (strftime(reported_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS reported_at,
                        strftime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%fZ') AS ingestion_timestamp)
      FROM stored_snapshots)"""

_KEY_FIELDS = ", ".join(
    f"{string(json_field(parsed('msg_key'), 'payload', name))} AS key_{name}"
    for name in ("city", "station_id", "reported_at")
)

CDC_UNWRAP = f"""
SELECT msg_offset, kind, if(is_change, op, NULL) AS op, {_KEY_FIELDS},
       {", ".join(f"if(kind = 'row', {name}, NULL) AS {name}" for name in _STORE_COLUMN_NAMES)}
FROM (SELECT *, CASE WHEN msg_value IS NULL THEN 'tombstone'
                     WHEN source_table != 'stations' THEN 'other_table'
                     WHEN NOT is_change THEN 'damaged' WHEN op = 'd' THEN 'delete' ELSE 'row' END AS kind
      FROM ({DECODED_MESSAGES}))"""

_CHANGE_LOG_FIELDS = ", ".join(
    name if name in KEY.split(", ") else f"if(op = 'd', NULL, {name}) AS {name}"
    for name in _STORE_COLUMN_NAMES
)

CDC_STREAM = f"SELECT msg_offset, {_CHANGE_LOG_FIELDS}, op, {_FOLDER_EXPR} FROM ({STATION_CHANGES})"

CDC_ARCHIVE = (
    f"SELECT {STORE_COLUMNS}, {_FOLDER_EXPR} FROM ({STATION_CHANGES}) WHERE op != 'd'"
)

CDC_BOOTSTRAP = f"""
SELECT 'r' AS op, strftime({_CAPTURE_START}, '%Y/%m/%d') AS folder, city, station_id, reported_at, name,
       free_bikes, empty_slots, slots
FROM stored_snapshots
UNION ALL
SELECT op, {_FOLDER_EXPR}, city, station_id, instant, name, free_bikes, empty_slots, slots
FROM ({STATION_CHANGES}) WHERE op != 'd' AND ts_ms >= epoch_ms({_CAPTURE_START})"""
