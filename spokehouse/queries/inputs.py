"""Shared inputs and defaults for the queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.session import create_temp_dir
from spokehouse.sources.dataset import load, load_documents
from spokehouse.sources.lake import copy_to_lake
from spokehouse.sources.stores import ParquetStore
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.runner import ReplaySource

# Export date of the staging table; the default as-of date for reports with a lookback window.
STAGING_DAY = dt.date(2025, 3, 31)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "staged_readings")


def create_temp_lake(
    spark: SparkSession, data_dir: str, plain_names: bool = False
) -> str:
    """Write ``lake_rows`` to a temporary lake partitioned by day and return its root path."""
    root = f"{create_temp_dir(spark, 'lake')}/stations"
    copy_to_lake(load(spark, data_dir, "lake_rows"), root, plain_names)
    return root


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_temp_dir(spark, "warehouse"))


def create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse seeded with a copy of the staging table."""
    warehouse = create_empty_warehouse(spark)
    readings_df = staged(spark, data_dir)
    warehouse.staging.replace(
        readings_df, gather=warehouse.staging.is_scattered(readings_df)
    )
    return warehouse


def create_seeded_store(spark: SparkSession, data_dir: str) -> ParquetStore:
    """Create a temporary store seeded with a copy of the stored snapshots."""
    store = ParquetStore(spark, create_temp_dir(spark, "store"))
    store.replace(load(spark, data_dir, "stored_snapshots"))
    return store


def load_message_recording(spark: SparkSession, data_dir: str) -> ReplaySource:
    """Return a source that replays the CDC messages in offset order."""
    messages_df = load_documents(spark, data_dir, "change_messages")
    return ReplaySource(
        messages_df, F.col("msg_offset"), create_temp_dir(spark, "topic")
    )


def load_lake_recording(spark: SparkSession, data_dir: str) -> ReplaySource:
    """Return a source that replays the lake rows in partition date order."""
    sort_key = F.expr("try_cast(replace(folder, '/', '') AS BIGINT)")
    return ReplaySource(
        load(spark, data_dir, "lake_rows"), sort_key, create_temp_dir(spark, "arrivals")
    )
