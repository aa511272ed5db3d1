"""Encode store rows as change data capture (CDC) messages and decode them again.

Key and value are JSON objects with a ``schema`` and a ``payload``. A value's payload is an
envelope: ``before`` and ``after`` rows, their ``source`` table, the ``op`` (r for a snapshot read,
c, u or d) and the commit time ``ts_ms``. A null value is a tombstone. All transformations are
stateless, so they work on both batch and streaming DataFrames.
"""

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import json_values as js
from spokehouse.functions.times import format_timestamp, parse_timestamp
from spokehouse.operators.rows import with_columns_evaluated_once
from spokehouse.schemas import (
    FEED_TIMESTAMP_FIELD,
    LAKE_FILE_SCHEMA,
    READING_KEY,
    TIMESTAMP_COLUMNS,
)

SOURCE_SCHEMA = "bikeshare"
SOURCE_TABLE = "stations"
TOPIC = f"pg.{SOURCE_SCHEMA}.{SOURCE_TABLE}"

_REQUIRED_FIELDS = ("station_id", "name", "reported_at", "ingestion_timestamp", "city")
_MESSAGE_TYPES = {"string": "string", "double": "double", "int": "int32"}


def _schema_field(name: str, field_type: str, optional: bool = False) -> dict:
    return {"type": field_type, "optional": optional, "field": name}


def _row_fields(names: Sequence[str]) -> list[dict]:
    field_types = {
        field.name: _MESSAGE_TYPES[field.dataType.simpleString()]
        for field in LAKE_FILE_SCHEMA
    }
    return [
        _schema_field(name, field_types[name], name not in _REQUIRED_FIELDS)
        for name in names
    ]


def _envelope_fields() -> list[dict]:
    row_fields = _row_fields(LAKE_FILE_SCHEMA.names)
    source_fields = [_schema_field(n, "string") for n in ("schema", "table")]
    return [
        {**_schema_field("before", "struct", optional=True), "fields": row_fields},
        {**_schema_field("after", "struct", optional=True), "fields": row_fields},
        {**_schema_field("source", "struct"), "fields": source_fields},
        _schema_field("op", "string"),
        _schema_field("ts_ms", "int64"),
    ]


def _with_schema(fields: list[dict], payload: Column) -> Column:
    schema_json = json.dumps(
        {"type": "struct", "fields": fields}, separators=(",", ":")
    )
    payload_json = F.to_json(payload, {"ignoreNullFields": "false"})
    return F.concat(
        F.lit(f'{{"schema":{schema_json},"payload":'), payload_json, F.lit("}")
    )


def format_timestamp_columns(store_rows: DataFrame) -> DataFrame:
    """Format both timestamp columns as ISO-8601 strings, as used in CDC messages and the lake."""
    return store_rows.withColumns(
        {name: format_timestamp(name) for name in TIMESTAMP_COLUMNS}
    )


def encode(store_rows: DataFrame, op: str, commit_time: dt.datetime) -> DataFrame:
    """Encode each store row as a snapshot read (``op="r"``) or insert (``op="c"``) at ``commit_time``."""
    envelope = F.expr(
        f"""named_struct(
            'before', CAST(NULL AS STRING),
            'after', struct({", ".join(LAKE_FILE_SCHEMA.names)}),
            'source', named_struct('schema', '{SOURCE_SCHEMA}', 'table', '{SOURCE_TABLE}'))"""
    )
    payload = envelope.withField("op", F.lit(op)).withField(
        "ts_ms", F.unix_millis(F.lit(commit_time))
    )
    return format_timestamp_columns(store_rows).select(
        F.lit(TOPIC).alias("topic"),
        _with_schema(_row_fields(READING_KEY), F.struct(*READING_KEY)).alias("msg_key"),
        _with_schema(_envelope_fields(), payload).alias("msg_value"),
        F.lit(commit_time).alias("sent_at"),
    )


def _typed_fields(field_names: Sequence[str]) -> list[Column]:
    """Cast ``field_names`` of the ``sent`` struct to the lake schema's types, matched by position."""
    return [
        F.expr(js.cast_strict(f"sent.{name}", field.dataType.simpleString())).alias(
            name
        )
        for name, field in zip(field_names, LAKE_FILE_SCHEMA)
    ]


def unwrap_envelope(messages: DataFrame, table: str = SOURCE_TABLE) -> DataFrame:
    """Add each message's ``kind``, ``op``, ``ts_ms``, ``row`` and the row's ``instant``.

    ``kind`` is ``row``, ``delete``, ``tombstone``, ``other_table`` or ``damaged``. ``row`` is the
    after image, or for a delete the before image, in which only the key is meaningful. It is
    null for the other kinds. Fields that are missing or of the wrong type are null.
    """
    envelope = js.to_variant_struct(
        js.parse_member("msg_value", "payload"),
        ["before", "after", "source", "op", "ts_ms"],
    )
    source_table = js.cast_strict(
        "try_variant_get(envelope.source, '$.table')", "string"
    )
    row_image = js.to_variant_struct(
        "IF(op = 'd', envelope.before, envelope.after)", LAKE_FILE_SCHEMA.names
    )
    has_key = (
        "row.city IS NOT NULL AND row.station_id IS NOT NULL AND instant IS NOT NULL"
    )
    kind_expr = f"""CASE WHEN msg_value IS NULL THEN 'tombstone'
                    WHEN NOT followed THEN 'other_table'
                    WHEN followed AND {has_key} AND op = 'd' THEN 'delete'
                    WHEN followed AND {has_key} AND op IN ('r', 'c', 'u') THEN 'row'
                    ELSE 'damaged' END"""
    decoded = (
        messages.withColumn("envelope", F.expr(envelope))
        .withColumns(
            {
                "op": F.expr(js.cast_strict("envelope.op", "string")),
                "followed": F.expr(source_table) == table,
            }
        )
        .withColumn("sent", F.expr(row_image))
        .withColumn("row", F.struct(*_typed_fields(LAKE_FILE_SCHEMA.names)))
        .withColumn("instant", parse_timestamp("row.reported_at"))
        .withColumn("kind", F.expr(kind_expr))
    )
    output_exprs = {name: name for name in ("op", "row", "instant")}
    output_exprs["ts_ms"] = js.cast_strict("envelope.ts_ms", "bigint")
    change_exprs = {
        name: f"IF(kind IN ('row', 'delete'), {expr}, NULL)"
        for name, expr in output_exprs.items()
    }
    unwrapped = with_columns_evaluated_once(decoded, {"kind": "kind", **change_exprs})
    return unwrapped.select(*messages.columns, "kind", *output_exprs)


def with_key_fields(messages: DataFrame) -> DataFrame:
    """Add ``key_city``, ``key_station_id`` and ``key_reported_at``, including for tombstones."""
    key_expr = js.to_variant_struct(js.parse_member("msg_key", "payload"), READING_KEY)
    field_exprs = [
        f"{js.cast_strict(f'sent_key.{name}', 'string')} AS key_{name}"
        for name in READING_KEY
    ]
    return messages.withColumn("sent_key", F.expr(key_expr)).selectExpr(
        "* EXCEPT (sent_key)", *field_exprs
    )


def station_changes(messages: DataFrame, table: str = SOURCE_TABLE) -> DataFrame:
    """Return the valid changes to ``table``, including deletes, with row fields flattened to columns."""
    changes = unwrap_envelope(messages, table).filter("kind IN ('row', 'delete')")
    return changes.select("msg_offset", "sent_at", "op", "ts_ms", "instant", "row.*")


def new_rows(messages: DataFrame, table: str = SOURCE_TABLE) -> DataFrame:
    """Return the changes that have an after image: snapshot reads, inserts and updates."""
    return station_changes(messages, table).filter("op != 'd'")


def parse_flat_messages(messages: DataFrame) -> DataFrame:
    """Parse messages whose payload is a row with no envelope into ``sent_at`` and the row's columns.

    The event time field is named ``timestamp``. Tombstones, malformed messages and rows without
    a key are dropped.
    """
    field_names = [
        FEED_TIMESTAMP_FIELD if name == "reported_at" else name
        for name in LAKE_FILE_SCHEMA.names
    ]
    parsed = messages.select(
        "sent_at",
        F.expr(
            js.to_variant_struct(js.parse_member("msg_value", "payload"), field_names)
        ).alias("sent"),
    )
    rows = with_columns_evaluated_once(
        parsed, {"row": F.struct(*_typed_fields(field_names))}
    ).select("sent_at", "row.*")
    return rows.dropna(subset=["city", "station_id", FEED_TIMESTAMP_FIELD])
