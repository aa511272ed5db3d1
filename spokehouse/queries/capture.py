"""Change data capture (CDC): encode and decode messages, and archive them to the lake."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.times import parse_timestamp
from spokehouse.operators import changes
from spokehouse.queries.inputs import load_message_recording
from spokehouse.schemas import COUNT_COLUMNS, READING_KEY
from spokehouse.session import create_temp_dir
from spokehouse.sources.dataset import load, load_documents
from spokehouse.sources.lake import RECORDS_PER_FILE, read_lake
from spokehouse.streaming import capture
from spokehouse.streaming.runner import replay

# Timestamp at which the store was exported.
CAPTURE_START = dt.datetime(2025, 4, 3, 6, tzinfo=dt.UTC)


def cdc_snapshot(
    spark: SparkSession, data_dir: str, snapshot_time: dt.datetime = CAPTURE_START
) -> DataFrame:
    """Encode each stored row as a CDC snapshot message, and return it with its decoded fields."""
    messages = changes.encode(
        load_documents(spark, data_dir, "stored_snapshots"), "r", snapshot_time
    )
    return changes.unwrap_envelope(messages).select(
        "msg_key", "msg_value", "op", "ts_ms", "row.*"
    )


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each CDC message into its kind, key and new row, if it has one."""
    decoded = changes.with_key_fields(
        changes.unwrap_envelope(load_documents(spark, data_dir, "change_messages"))
    )
    key_cols = [f"key_{name}" for name in READING_KEY]
    return decoded.withColumn("row", F.expr("IF(kind = 'row', row, NULL)")).select(
        "msg_offset", "kind", "op", *key_cols, "row.*"
    )


def cdc_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a flat change log of the station table, including deletes."""
    root = create_temp_dir(spark, "change_log")
    messages = load_message_recording(spark, data_dir)
    replay(
        capture.change_log(messages.stream, f"{root}/log"),
        f"{root}/checkpoint",
        messages,
    )
    return read_lake(spark, f"{root}/log", capture.CHANGE_LOG_FILE)


def cdc_archive(
    spark: SparkSession, data_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Stream the CDC messages into a new lake, and return its rows."""
    root = create_temp_dir(spark, "archive")
    messages = load_message_recording(spark, data_dir)
    job = capture.archive(messages.stream, f"{root}/lake", records_per_file)
    replay(job, f"{root}/checkpoint", messages)
    return read_lake(spark, f"{root}/lake")


def cdc_bootstrap(
    spark: SparkSession, data_dir: str, snapshot_time: dt.datetime = CAPTURE_START
) -> DataFrame:
    """Archive an initial snapshot of the store and the subsequent changes, and return the lake's rows."""
    root = create_temp_dir(spark, "bootstrap")
    messages = load_message_recording(spark, data_dir)
    lake_path = f"{root}/lake"
    checkpoint = f"{root}/checkpoint"
    stored = load(spark, data_dir, "stored_snapshots")
    replay(
        capture.bootstrap(
            stored, messages.stream, lake_path, snapshot_time, checkpoint
        ),
        checkpoint,
        messages,
    )
    return (
        read_lake(spark, lake_path, capture.BOOTSTRAPPED_FILE)
        .withColumn("reported_at", parse_timestamp("reported_at"))
        .select("op", "folder", *READING_KEY, "name", *COUNT_COLUMNS)
    )
