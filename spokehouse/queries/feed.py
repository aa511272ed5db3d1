"""Queries that inspect and validate raw feed responses and catalogs, and extract their stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.times import parse_timestamp
from spokehouse.operators import feed, feed_health
from spokehouse.schemas import COUNT_COLUMNS, COORDINATE_COLUMNS
from spokehouse.session import create_temp_dir
from spokehouse.sources import landing
from spokehouse.sources.dataset import load_documents

_LINEAGE_COLUMNS = ("payload_id", "position")


def _load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir, "feed_payloads")


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.network_catalog(load_documents(spark, data_dir, "catalog_docs"))


def network_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks in each valid catalog, with their operators and locations."""
    return _load_catalog(spark, data_dir).drop("fetched_at")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when networks are added to the catalog and when their attributes change."""
    return feed_health.catalog_changes(_load_catalog(spark, data_dir))


def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses to a landing directory, read them back and summarize each payload."""
    landing_dir = create_temp_dir(spark, "landing")
    landing.write_response_lines(_load_payloads(spark, data_dir), landing_dir)
    return feed.describe_payloads(landing.read_response_lines(spark, landing_dir))


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response against the feed schema and return the result with error details."""
    validated_df = feed.validate_payloads(_load_payloads(spark, data_dir))
    return validated_df.select(
        "payload_id", "verdict", "bad_stations", "bad_vehicles", "detail"
    )


def station_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid response into one row per station, with its city and ingestion timestamp."""
    snapshots_df = feed.normalize(_load_payloads(spark, data_dir))
    return snapshots_df.select(
        *_LINEAGE_COLUMNS, "network_id", "city", "station_id", "ingestion_timestamp"
    )


def station_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's capacity and whether it was declared or inferred from the counts."""
    is_declared = F.expr("declared_slots IS NOT NULL AS declared")
    return feed.normalize(_load_payloads(spark, data_dir)).select(
        *_LINEAGE_COLUMNS, *COUNT_COLUMNS, is_declared
    )


def timestamp_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's raw, repaired and parsed timestamp."""
    return feed.normalize(_load_payloads(spark, data_dir)).select(
        *_LINEAGE_COLUMNS,
        "sent_time",
        F.col("reported_at").alias("reported_text"),
        parse_timestamp("reported_at").alias("reported_at"),
    )


def station_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into station snapshots, with capacity resolved and timestamps repaired."""
    return feed.normalize(_load_payloads(spark, data_dir)).select(
        *_LINEAGE_COLUMNS,
        "station_id",
        "name",
        *COORDINATE_COLUMNS,
        *COUNT_COLUMNS,
        F.col("reported_at").alias("reported_text"),
        parse_timestamp("reported_at").alias("reported_at"),
        "ingestion_timestamp",
        "city",
    )


def station_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten schema-defined fields from each station's free-form ``extra`` object."""
    validated_df = feed.validate_payloads(_load_payloads(spark, data_dir))
    return feed.extract_station_extras(feed.explode_stations(validated_df))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each network's feed."""
    return feed_health.schema_drift(_load_payloads(spark, data_dir))


def network_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's periods of consecutive feed failures."""
    return feed_health.network_outages(_load_payloads(spark, data_dir))
