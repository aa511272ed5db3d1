"""Streaming ingestion into the store and the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from spokehouse.operators.staging import stage
from spokehouse.plans.ingestion import ingest_everything
from spokehouse.schemas import (
    COUNT_COLUMNS,
    LAKE_SCHEMA,
    COORDINATE_COLUMNS,
    READING_KEY,
    STAGING_SCHEMA,
)
from spokehouse.sources.logs import FailureLog
from spokehouse.sources.merging import UpsertTable
from spokehouse.sources.stores import Store
from spokehouse.streaming.runner import for_each_batch

_CORRECTION_ORDER = (
    "folder",
    "ingestion_timestamp",
    *COUNT_COLUMNS,
    "name",
    *COORDINATE_COLUMNS,
)


def ingest(
    payloads_df: DataFrame, store: Store, failure_log: FailureLog
) -> DataStreamWriter:
    """Write new snapshots from feed responses to the store. A run's responses must arrive in the same micro-batch.

    A stalled station repeats an old reading indefinitely, so no watermark could bound the deduplication
    state. Rows are deduplicated against the store instead, reading only the hours each batch covers.
    """
    return payloads_df.writeStream.foreachBatch(
        lambda batch_df, _: ingest_everything(batch_df, store, failure_log)
    )


class DedupedStaging:
    """A staging table deduplicated by reading key, where later corrections supersede earlier rows."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType([*STAGING_SCHEMA, LAKE_SCHEMA["folder"]])
        self._rows = UpsertTable(
            spark, root, schema, "reported_at", READING_KEY, _CORRECTION_ORDER
        )

    def follow(self, lake_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stage(lake_df, keep=["folder"]), self._apply)

    def read(self) -> DataFrame:
        return self._rows.read().drop("folder")

    def _apply(self, batch_df: DataFrame, _: int) -> None:
        self._rows.offer(batch_df)
