"""Availability, activity and equipment reports that supplement the ten marts."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import activity, availability, extras, feed, sketches
from spokehouse.queries.inputs import create_empty_warehouse, staged
from spokehouse.sources.dataset import load, load_documents


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 station table that tracks name, location and capacity changes."""
    return availability.station_history(staged(spark, data_dir))


def network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations opened, closed and in service per city, for each date with a change."""
    return availability.network_growth(staged(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in station readings, distinguishing station outages from city-wide outages."""
    return availability.reporting_gaps(staged(spark, data_dir))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period during which a station stayed empty or full."""
    return availability.stockout_episodes(staged(spark, data_dir))


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily availability per station, weighting each reading by its duration."""
    return availability.time_weighted_availability(staged(spark, data_dir))


def docked_bikes_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a half-hourly time series of docked bikes and bikes in use per city."""
    return availability.docked_bikes_timeline(staged(spark, data_dir))


def truck_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden bike count changes that suggest rebalancing by staff."""
    return activity.truck_visits(staged(spark, data_dir))


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest stations per city and week."""
    return activity.busiest_stations(staged(spark, data_dir))


def city_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rentals per city with a seven-day moving average and week-over-week change."""
    return activity.city_activity_trend(staged(spark, data_dir))


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up availability metrics to the day, city, country and overall levels."""
    catalog = feed.network_catalog(load_documents(spark, data_dir, "catalog_docs"))
    return activity.country_rollup(staged(spark, data_dir), catalog)


def commuter_flow_local(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Berlin"
) -> DataFrame:
    """Identify morning source and sink stations per city, using local time."""
    return activity.commuter_flow_local(staged(spark, data_dir), time_zone)


def anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the anomaly rule would have fired, using only prior days as the baseline."""
    return activity.anomaly_backtest(staged(spark, data_dir))


def ebike_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of electric bikes per city."""
    return extras.ebike_share(load_documents(spark, data_dir, "lake_rows"))


def payment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations in each city that currently accept each payment method."""
    return extras.payment_coverage(load(spark, data_dir, "stored_snapshots"))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling weekly counts of active and ever-empty stations from stored daily sketches."""
    daily_sketches = sketches.daily_station_sketches(staged(spark, data_dir))
    return sketches.weekly_station_counts(
        create_empty_warehouse(spark).save("station_sketches", daily_sketches)
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each city's feed lag at poll time."""
    return sketches.lag_percentiles(staged(spark, data_dir))


def approx_fill_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical range of station occupancy per city, weekday and hour."""
    return sketches.fill_bands(staged(spark, data_dir))
