"""Data quality checks and reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import audits
from spokehouse.queries.inputs import staged
from spokehouse.sources.dataset import load, load_documents


def reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily quality checks on staging: duplicate keys, invalid counts and coordinates, future timestamps."""
    return audits.reading_quality(staged(spark, data_dir))


def store_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the lake by reading key."""
    stored = load(spark, data_dir, "stored_snapshots")
    return audits.store_lake_reconcile(stored, load(spark, data_dir, "lake_rows"))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving readings that a high-water mark load would silently skip."""
    return audits.late_row_audit(
        load(spark, data_dir, "lake_rows"), staged(spark, data_dir)
    )


def station_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids shared by multiple cities, and measure their impact on keys and velocity."""
    return audits.station_id_collisions(staged(spark, data_dir))


def stalled_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that are still listed but keep repeating a stale reading."""
    return audits.stalled_stations(load(spark, data_dir, "snapshot_batches"))


def change_stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, malformed messages, redeliveries and latency for the CDC stream."""
    return audits.change_stream_health(
        load_documents(spark, data_dir, "change_messages")
    )


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with multiple spellings, which every mart treats as separate cities."""
    return audits.city_spellings(staged(spark, data_dir))


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with clock skew and estimate their offsets."""
    return audits.clock_offsets(staged(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness per city for the store, topic, lake and staging."""
    stored = load(spark, data_dir, "stored_snapshots")
    lake_rows = load(spark, data_dir, "lake_rows")
    messages = load_documents(spark, data_dir, "change_messages")
    return audits.data_freshness(stored, messages, lake_rows, staged(spark, data_dir))
