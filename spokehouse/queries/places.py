"""Geospatial queries on station and vehicle locations, trips and rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import neighbors, rebalancing, trips, vehicles
from spokehouse.queries.inputs import staged
from spokehouse.sources.dataset import load_documents


def nearest_bike_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each empty station, return the three nearest stations in its city that have bikes."""
    return neighbors.nearest_bike_station(staged(spark, data_dir))


def neighbor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly bike counts between neighboring stations."""
    return neighbors.neighbor_correlation(staged(spark, data_dir))


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components by walking distance, with each area's bike total."""
    return neighbors.service_areas(staged(spark, data_dir))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan bike transfers from surplus stations to nearby deficit stations, nearest pairs first."""
    return rebalancing.rebalancing_plan(
        rebalancing.compute_imbalances(staged(spark, data_dir))
    )


def truck_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan capacity-constrained truck routes through surplus and deficit stations."""
    return rebalancing.truck_routes(
        rebalancing.compute_imbalances(staged(spark, data_dir))
    )


def trip_flow_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station-to-station trips from rentals, returns and distance."""
    return trips.estimate_trips(staged(spark, data_dir))


def vehicle_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer free-floating vehicle trips from consecutive positions."""
    return vehicles.vehicle_moves(load_documents(spark, data_dir, "feed_payloads"))


def stray_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find free-floating vehicles parked far from every station in their network."""
    return vehicles.stray_vehicles(load_documents(spark, data_dir, "feed_payloads"))


def vehicle_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots of free-floating vehicles using density-based clustering."""
    return vehicles.vehicle_hotspots(load_documents(spark, data_dir, "feed_payloads"))
