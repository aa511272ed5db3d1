"""Queries for the station ML models, with holdout actuals alongside predictions where available."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import clusters, faults, forecast, peers, siting, stockout
from spokehouse.models import unmet_demand as unmet
from spokehouse.models.profiles import station_profiles
from spokehouse.queries.inputs import STAGING_DAY, staged


def usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by daily occupancy profile."""
    return clusters.usage_clusters(station_profiles(staged(spark, data_dir)))


def approx_similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five approximate nearest neighbors by daily occupancy profile, across all cities."""
    return peers.similar_stations(station_profiles(staged(spark, data_dir)))


def bikes_forecast(
    spark: SparkSession, data_dir: str, day: dt.date = STAGING_DAY
) -> DataFrame:
    """Forecast each station's bike count for the hours of ``day`` in which it reported."""
    return forecast.forecast_bikes(staged(spark, data_dir), day).filter(
        "actual IS NOT NULL"
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, day: dt.date = STAGING_DAY
) -> DataFrame:
    """Predict the probability that a non-empty station runs out of bikes within two hours."""
    return stockout.stockout_risk(staged(spark, data_dir), day)


def new_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's actual demand and its predicted demand when held out as a new site."""
    return siting.new_station_demand(staged(spark, data_dir))


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rentals lost while stations were empty and returns lost while they were full."""
    return unmet.unmet_demand(staged(spark, data_dir))


def faulty_station_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by signs of stuck sensors, broken docks or unrentable bikes."""
    return faults.faulty_station_scores(staged(spark, data_dir))
