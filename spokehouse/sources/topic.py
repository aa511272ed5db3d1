"""The store's change data capture (CDC) topic, backed by Kafka or by Parquet segments with the same schema."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators import changes
from spokehouse.schemas import MESSAGES_SCHEMA
from spokehouse.sources.files import HadoopFileSystem
from spokehouse.sources.stores import ParquetStore

_SEGMENT_PREFIX = "through-version-"


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to change messages.

    Offsets order messages only within a partition. That gives per-key ordering, which is all the
    consumers need.
    """
    return records_df.selectExpr(
        "offset AS msg_offset",
        "topic",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS msg_value",
        "timestamp AS sent_at",
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = changes.TOPIC,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream change messages from Kafka, with at most ``max_offsets_per_trigger`` per micro-batch.

    Requires Spark's Kafka connector on the classpath.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = max_offsets_per_trigger
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def publish_inserts(store: ParquetStore, topic_dir: str, sent_at: dt.datetime) -> None:
    """Publish one change message to ``topic_dir`` for each row inserted since the last call.

    Each segment is committed by an atomic rename and named after the last store version it covers, so
    the directory itself acts as the CDC checkpoint. Offsets are increasing but not consecutive.
    """
    fs = HadoopFileSystem(store.spark, topic_dir)
    segments = fs.names(topic_dir, f"{_SEGMENT_PREFIX}*")
    captured_version = (
        int(segments[-1].removeprefix(_SEGMENT_PREFIX)) if segments else 0
    )
    inserted_df, current_version = store.read_written_after(captured_version)
    if current_version == captured_version:
        return
    last_offset = 0
    if segments:
        latest_segment_df = store.spark.read.schema(MESSAGES_SCHEMA).parquet(
            f"{topic_dir}/{segments[-1]}"
        )
        last_offset = latest_segment_df.agg(F.max("msg_offset")).first()[0] or 0
    offset = F.monotonically_increasing_id() + (last_offset + 1)
    messages_df = changes.encode(inserted_df, "c", sent_at).withColumn(
        "msg_offset", offset
    )
    temp_path = f"{topic_dir}/_draft-{uuid.uuid4().hex}"
    messages_df.select(*MESSAGES_SCHEMA.names).write.parquet(temp_path)
    fs.move(temp_path, f"{topic_dir}/{_SEGMENT_PREFIX}{current_version:010d}")
