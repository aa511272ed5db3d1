"""Streaming jobs that replay recorded tables in several batches, restarting after each batch."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.queries.inputs import (
    STAGING_DAY,
    load_lake_recording,
    load_message_recording,
    staged,
)
from spokehouse.session import run_concurrently, create_temp_dir
from spokehouse.sources.dataset import load, load_documents
from spokehouse.sources.logs import FailureLog
from spokehouse.sources.stores import ParquetStore
from spokehouse.streaming import capture, ingestion, live
from spokehouse.streaming.runner import LiveView, ReplaySource, replay


def _replay_into_view(
    spark: SparkSession, view: LiveView, *sources: ReplaySource
) -> DataFrame:
    job = view.follow(*(source.stream for source in sources))
    replay(job, create_temp_dir(spark, "checkpoint"), *sources)
    return view.read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed feed responses into an empty store and return its contents."""
    root = create_temp_dir(spark, "ingestion")
    payloads = ReplaySource(
        load_documents(spark, data_dir, "feed_payloads"), F.col("run_id"), root
    )
    store = ParquetStore(spark, f"{root}/store")
    job = ingestion.ingest(
        payloads.stream, store, FailureLog(spark, f"{root}/failures")
    )
    replay(job, f"{root}/checkpoint", payloads)
    return store.read()


def stream_cdc_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a replica of the store after applying all CDC inserts, updates and deletes."""
    replica = capture.Replica(spark, create_temp_dir(spark, "replica"))
    replica.seed(load(spark, data_dir, "stored_snapshots"))
    return _replay_into_view(spark, replica, load_message_recording(spark, data_dir))


def stream_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CDC events archived to the lake per city and hour."""
    sources = run_concurrently(
        spark,
        lambda: load_message_recording(spark, data_dir),
        lambda: load_lake_recording(spark, data_dir),
    )
    return _replay_into_view(
        spark, capture.ArchiveAudit(spark, create_temp_dir(spark, "audit")), *sources
    )


def stream_stage_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and corrected records into exactly one staging row per reading."""
    view = ingestion.DedupedStaging(spark, create_temp_dir(spark, "staging"))
    return _replay_into_view(spark, view, load_lake_recording(spark, data_dir))


def stream_station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live view of each station's latest status."""
    view = live.HealthBoard(spark, create_temp_dir(spark, "board"))
    return _replay_into_view(spark, view, load_lake_recording(spark, data_dir))


def stream_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate availability per city from the CDC stream in one-hour windows sliding every 30 minutes."""
    view = live.CityWindows(spark, create_temp_dir(spark, "windows"))
    return _replay_into_view(spark, view, load_message_recording(spark, data_dir))


def stream_station_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of daily rentals and returns per station."""
    view = live.RunningVelocity(spark, create_temp_dir(spark, "velocity"))
    return _replay_into_view(spark, view, load_lake_recording(spark, data_dir))


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, today: dt.date = STAGING_DAY
) -> DataFrame:
    """Emit an alert for each incoming reading that is anomalous for its station and hour."""
    view = live.AnomalyAlerts(spark, create_temp_dir(spark, "alerts"))
    view.learn(staged(spark, data_dir), today)
    return _replay_into_view(spark, view, load_lake_recording(spark, data_dir))


def stream_empty_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's zero-bike readings into incidents."""
    view = live.EmptyIncidents(spark, create_temp_dir(spark, "incidents"))
    return _replay_into_view(spark, view, load_lake_recording(spark, data_dir))
