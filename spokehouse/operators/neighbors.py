"""Spatial analysis of stations: nearest neighbors, service areas and neighbor correlation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import has_valid_coordinates
from spokehouse.functions.times import DAY, period, utc_hour
from spokehouse.operators.proximity import (
    cluster_locations,
    find_knn_candidates,
    join_within_radius,
)
from spokehouse.operators.rows import join_lookup, latest_per_key
from spokehouse.schemas import (
    COUNT_COLUMNS,
    COORDINATE_COLUMNS,
    STATION_KEY,
    TIMESTAMP_COLUMNS,
)
from spokehouse.session import checkpoint_reliably, materialized


def get_latest_states(staged: DataFrame) -> DataFrame:
    """Return the coordinates, bike count and capacity from each station's latest reading."""
    sort_columns = [*TIMESTAMP_COLUMNS, *COUNT_COLUMNS, *COORDINATE_COLUMNS]
    latest = latest_per_key(
        staged.select(*STATION_KEY, *sort_columns), STATION_KEY, sort_columns
    )
    return latest.select(*STATION_KEY, *COORDINATE_COLUMNS, "free_bikes", "slots")


def get_latest_geolocated_stations(staged: DataFrame) -> DataFrame:
    """Return the rows of ``get_latest_states`` that have valid coordinates."""
    return get_latest_states(staged).filter(has_valid_coordinates())


def nearest_bike_station(staged: DataFrame, k: int = 3) -> DataFrame:
    """For each empty station, find the ``k`` nearest stations in the same city that have bikes."""
    stations = checkpoint_reliably(get_latest_geolocated_stations(staged).drop("slots"))
    empty_stations = stations.filter("free_bikes = 0")
    stations_with_bikes = stations.filter("free_bikes > 0")
    distance_window = Window.partitionBy(*STATION_KEY).orderBy(
        F.round("metres"), "other_station_id"
    )
    return (
        find_knn_candidates(
            empty_stations, stations_with_bikes, "city", "station_id", k
        )
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= k)
        .select(*STATION_KEY, "rank", "other_station_id", "other_free_bikes", "metres")
    )


def service_areas(staged: DataFrame, max_walk_metres: float = 400) -> DataFrame:
    """Cluster stations into areas connected by short walks, with each area's station and bike counts."""
    geolocated = checkpoint_reliably(get_latest_geolocated_stations(staged))
    clustered = checkpoint_reliably(
        cluster_locations(geolocated, "city", max_walk_metres)
    )
    areas = clustered.groupBy("city", "cluster").agg(
        F.expr("min(station_id) AS area_id"),
        F.expr("count(*) AS area_stations"),
        F.expr("coalesce(sum(free_bikes), 0) AS area_bikes"),
    )
    return join_lookup(clustered, areas, ["city", "cluster"]).select(
        *STATION_KEY, "area_id", "area_stations", "area_bikes"
    )


def _build_daily_series(staged: DataFrame) -> DataFrame:
    """Build an array of hourly mean bike counts per station and day; hours without data are null."""
    hourly_means = ", ".join(
        f"avg(IF(hour = {hour}, free_bikes, NULL))" for hour in range(24)
    )
    return (
        staged.withColumn("hour", utc_hour("reported_at"))
        .groupBy(*STATION_KEY, period("reported_at", DAY).alias("day"))
        .agg(F.expr(f"array({hourly_means}) AS bikes"))
    )


def neighbor_correlation(
    staged: DataFrame, radius_metres: float = 500, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly bike counts for pairs of nearby stations.

    Series are joined to pairs as daily arrays and exploded only inside the aggregating task.
    """
    series = materialized(_build_daily_series(staged))
    eligible_stations = (
        series.groupBy(*STATION_KEY)
        .agg(F.expr("sum(array_size(array_compact(bikes))) AS hours"))
        .filter(F.col("hours") >= min_hours)
    )
    geolocated = get_latest_geolocated_stations(staged).select(
        *STATION_KEY, *COORDINATE_COLUMNS
    )
    locations = checkpoint_reliably(
        geolocated.join(eligible_stations, list(STATION_KEY), "left_semi")
    )
    pair_columns = [*STATION_KEY, "other_station_id", "metres"]
    pairs = join_within_radius(locations, locations, "city", radius_metres).filter(
        "station_id < other_station_id"
    )
    other_series = series.withColumnsRenamed(
        {"station_id": "other_station_id", "bikes": "other_bikes"}
    )
    has_variance = "min(own) < max(own) AND min(other) < max(other)"
    pearson_expr = (
        "try_divide(covar_pop(own, other), stddev_pop(own) * stddev_pop(other))"
    )
    return (
        pairs.select(pair_columns)
        .join(series, list(STATION_KEY))
        .join(other_series, ["city", "other_station_id", "day"])
        .selectExpr(
            *pair_columns, "inline(arrays_zip(bikes, other_bikes)) AS (own, other)"
        )
        .filter("own IS NOT NULL AND other IS NOT NULL")
        .groupBy(pair_columns)
        .agg(
            F.count("*").alias("shared_hours"),
            F.expr(
                f"IF({has_variance}, greatest(least({pearson_expr}, 1D), -1D), NULL) AS correlation"
            ),
        )
        .filter(F.col("shared_hours") >= min_hours)
    )
