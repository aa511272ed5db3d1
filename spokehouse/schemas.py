"""Schemas and keys for station snapshots at each pipeline stage, from the feed to the marts."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE, _INSTANT = DoubleType(), TimestampType()

STATION_KEY = ("city", "station_id")
READING_KEY = ("city", "station_id", "reported_at")
COUNT_COLUMNS = ("free_bikes", "empty_slots", "slots")
COORDINATE_COLUMNS = ("latitude", "longitude")
TIMESTAMP_COLUMNS = ("reported_at", "ingestion_timestamp")
# The name of ``reported_at`` in the feed, and in lakes, topics and tables written by external systems.
FEED_TIMESTAMP_FIELD = "timestamp"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _snapshot_fields(
    count_type: DataType, reported_type: DataType, ingested_type: DataType
) -> dict[str, DataType]:
    return {
        "station_id": _TEXT,
        "name": _TEXT,
        "latitude": _DOUBLE,
        "longitude": _DOUBLE,
        "free_bikes": count_type,
        "empty_slots": count_type,
        "slots": count_type,
        "reported_at": reported_type,
        "ingestion_timestamp": ingested_type,
        "city": _TEXT,
        "extra": _TEXT,
    }


CATALOG_DOCS_SCHEMA = _build_schema(catalog_id=_LONG, fetched_at=_INSTANT, body=_TEXT)
DEFAULT_NETWORKS_SCHEMA = _build_schema(network_id=_TEXT)
RUNS_SCHEMA = _build_schema(run_id=_LONG, started_at=_INSTANT, networks=_TEXT)
PAYLOADS_SCHEMA = _build_schema(
    payload_id=_LONG, run_id=_LONG, network_id=_TEXT, fetched_at=_INSTANT, body=_TEXT
)
BATCHES_SCHEMA = _build_schema(
    arrival_id=_LONG, batch_id=_LONG, **_snapshot_fields(_LONG, _TEXT, _INSTANT)
)
FAILURES_SCHEMA = _build_schema(
    run_id=_LONG, network=_TEXT, reason=_TEXT, error=_TEXT, timestamp=_INSTANT
)
STORE_SCHEMA = _build_schema(**_snapshot_fields(_INT, _INSTANT, _INSTANT))
MESSAGES_SCHEMA = _build_schema(
    msg_offset=_LONG, topic=_TEXT, msg_key=_TEXT, msg_value=_TEXT, sent_at=_INSTANT
)
LAKE_FILE_SCHEMA = _build_schema(**_snapshot_fields(_INT, _TEXT, _TEXT))
LAKE_SCHEMA = _build_schema(**_snapshot_fields(_INT, _TEXT, _TEXT), folder=_TEXT)
STAGING_SCHEMA = _build_schema(
    station_id=_TEXT,
    name=_TEXT,
    city=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    free_bikes=_INT,
    empty_slots=_INT,
    slots=_INT,
    reported_at=_INSTANT,
    ingestion_timestamp=_INSTANT,
)
