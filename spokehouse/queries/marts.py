"""Queries for the ten data marts and related views.

Each mart is written as a table and read back. It overwrites the table of the same name in the
``warehouse`` directory, or is written to a temporary directory if none is given.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import marts
from spokehouse.queries.inputs import STAGING_DAY, create_empty_warehouse, staged
from spokehouse.session import checkpoint_reliably
from spokehouse.sources.warehouse import Warehouse


def _save_mart(name: str, mart_df: DataFrame, warehouse: str | None) -> DataFrame:
    spark = mart_df.sparkSession
    return (
        Warehouse(spark, warehouse) if warehouse else create_empty_warehouse(spark)
    ).save(name, mart_df)


def daily_city_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute daily station count and bike availability per city, sorted by date descending."""
    mart_df = marts.daily_city_metrics(staged(spark, data_dir))
    return marts.sort_by_date_desc(_save_mart("daily_city_metrics", mart_df, warehouse))


def city_hourly_trends(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute average available bikes and empty docks per city, day of week and hour."""
    return _save_mart(
        "city_hourly_trends",
        marts.city_hourly_trends(staged(spark, data_dir)),
        warehouse,
    )


def station_health_latest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each station's latest reading, classified as empty, full or healthy."""
    return _save_mart(
        "station_health_latest",
        marts.station_health_latest(staged(spark, data_dir)),
        warehouse,
    )


def station_velocity(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate daily rentals and returns per station from changes in its bike count."""
    return _save_mart(
        "station_velocity", marts.station_velocity(staged(spark, data_dir)), warehouse
    )


def commuter_flow(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Classify stations by morning bike flow as sources, sinks or neutral."""
    return _save_mart(
        "commuter_flow", marts.commuter_flow(staged(spark, data_dir)), warehouse
    )


def station_personas(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Classify stations as commuter, recreational or balanced."""
    velocity_df = marts.station_velocity(staged(spark, data_dir))
    return _save_mart(
        "station_personas", marts.station_personas(velocity_df), warehouse
    )


def rebalancing_needs(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: dt.date = STAGING_DAY,
) -> DataFrame:
    """Compute how often each station was empty or full during the last week."""
    return _save_mart(
        "rebalancing_needs",
        marts.rebalancing_needs(staged(spark, data_dir), today),
        warehouse,
    )


def fleet_size_daily(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute daily dock capacity and active stations per city, sorted by date descending."""
    mart_df = marts.fleet_size_daily(staged(spark, data_dir))
    return marts.sort_by_date_desc(_save_mart("fleet_size_daily", mart_df, warehouse))


def neighborhood_density(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate current bikes and capacity per grid cell of about 1 km."""
    latest_df = marts.station_health_latest(staged(spark, data_dir))
    return _save_mart(
        "neighborhood_density", marts.neighborhood_density(latest_df), warehouse
    )


def station_anomalies(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: dt.date = STAGING_DAY,
) -> DataFrame:
    """Find stations whose latest bike count is an outlier for that hour of the day."""
    readings_df = staged(spark, data_dir)
    latest_df = marts.station_health_latest(readings_df)
    return _save_mart(
        "station_anomalies",
        marts.station_anomalies(readings_df, latest_df, today),
        warehouse,
    )


def station_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rental and return events from consecutive readings."""
    return marts.station_deltas(staged(spark, data_dir)).select(
        "station_id",
        "city",
        "reported_at",
        "free_bikes",
        "prev_free_bikes",
        "rentals",
        "returns",
    )


def hourly_baseline(
    spark: SparkSession, data_dir: str, today: dt.date = STAGING_DAY
) -> DataFrame:
    """Compute the historical mean and standard deviation of the bike count per station and hour of day."""
    return marts.hourly_baseline(staged(spark, data_dir), today)


def station_scorecard(
    spark: SparkSession, data_dir: str, today: dt.date = STAGING_DAY
) -> DataFrame:
    """Return one row per station with its health, persona, flow category, rebalancing needs and anomaly score."""
    readings_df = staged(spark, data_dir)
    latest_df = checkpoint_reliably(marts.station_health_latest(readings_df))
    return marts.station_scorecard(
        latest_df,
        marts.station_personas(marts.station_velocity(readings_df)),
        marts.commuter_flow(readings_df),
        marts.rebalancing_needs(readings_df, today),
        marts.station_anomalies(readings_df, latest_df, today),
    )
