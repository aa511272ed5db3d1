"""The ten marts derived from the staging table, and their shared transformations.

By default the marts key stations by ID alone, so stations in different cities that share an
ID are treated as one. Pass ``key=schemas.STATION_KEY`` to include the city in the key;
``audits.station_id_collisions`` measures the difference.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.measures import (
    label_dominant,
    positive_difference,
    snap_to_grid,
    is_outlier,
    percent,
    station_status,
    z_score,
)
from spokehouse.functions.times import (
    DAY,
    is_weekend,
    utc_midnight,
    period,
    period_start,
    utc_hour,
    utc_weekday,
)
from spokehouse.operators.rows import join_lookup, latest_per_key
from spokehouse.operators.timeline import Timeline
from spokehouse.schemas import COUNT_COLUMNS, COORDINATE_COLUMNS

STATION_ID_KEY = ("station_id",)
# Break timestamp ties on the remaining columns so that results are deterministic.
READING_ORDER = (
    "reported_at",
    "ingestion_timestamp",
    "city",
    *COUNT_COLUMNS,
    "name",
    *COORDINATE_COLUMNS,
)
STATION_NAME_KEY = ("station_id", "name", "city")
STATION_LOCATION_KEY = (*STATION_NAME_KEY, *COORDINATE_COLUMNS)

MORNING_HOURS = (7, 9)
DOMINANCE_RATIO = 1.5
RECENT_DAYS = 7
ANOMALY_THRESHOLD = 2.0
# Label order: first value dominates, second value dominates, neither dominates.
FLOW_LABELS = ("Morning Source (Residential)", "Morning Sink (Commercial)", "Neutral")
PERSONA_LABELS = ("Tourist/Recreational", "Commuter", "Balanced")


def _report_date() -> Column:
    return period_start("reported_at", DAY).alias("date")


def sort_by_date_desc(daily_report: DataFrame) -> DataFrame:
    """Sort a daily city report by date descending, then by city."""
    return daily_report.orderBy(F.desc("date"), F.asc_nulls_last("city"))


def daily_city_metrics(staged: DataFrame) -> DataFrame:
    """Compute distinct stations, mean bikes and free docks, and peak bike count per city and day."""
    return staged.groupBy("city", _report_date()).agg(
        F.count_distinct("station_id").alias("total_stations"),
        F.avg("free_bikes").alias("avg_free_bikes"),
        F.avg("empty_slots").alias("avg_empty_slots"),
        F.max("free_bikes").alias("max_free_bikes"),
    )


def city_hourly_trends(staged: DataFrame) -> DataFrame:
    """Compute mean bikes and free docks per city, day of week (Sunday is 0) and hour."""
    return staged.groupBy(
        "city",
        utc_weekday("reported_at").alias("day_of_week"),
        utc_hour("reported_at").alias("hour_of_day"),
    ).agg(
        F.avg("free_bikes").alias("avg_free_bikes"),
        F.avg("empty_slots").alias("avg_empty_slots"),
    )


def fleet_size_daily(staged: DataFrame) -> DataFrame:
    """Count reporting stations and sum their maximum capacities per city and day."""
    return (
        staged.groupBy("city", "station_id", _report_date())
        .agg(F.max("slots").alias("slots"))
        .groupBy("city", "date")
        .agg(
            F.sum("slots").alias("total_city_fleet_capacity"),
            F.count("station_id").alias("active_stations"),
        )
    )


def station_health_latest(
    staged: DataFrame, key: Sequence[str] = STATION_ID_KEY
) -> DataFrame:
    """Return each station's latest reading, regardless of age, labelled empty, full or healthy."""
    return latest_per_key(staged, key, READING_ORDER).select(
        *STATION_LOCATION_KEY,
        *COUNT_COLUMNS,
        F.col("reported_at").alias("last_updated"),
        station_status().alias("status"),
    )


def with_bike_changes(readings: Timeline, order: Sequence[str]) -> DataFrame:
    """Add ``prev_free_bikes`` and the decrease (``rentals``) or increase (``returns``) from it.

    The feed has no trip records, so bike count deltas are used as a proxy.
    """
    with_previous = readings.walk(order, previous=["free_bikes"]).rows()
    return with_previous.withColumns(
        {
            "rentals": positive_difference("prev_free_bikes", "free_bikes"),
            "returns": positive_difference("free_bikes", "prev_free_bikes"),
        }
    )


def station_deltas(staged: DataFrame, key: Sequence[str] = STATION_ID_KEY) -> DataFrame:
    """Return readings whose predecessor has a bike count, with the rentals or returns between the two."""
    changes = with_bike_changes(Timeline.of(staged, key), READING_ORDER)
    return changes.filter("prev_free_bikes IS NOT NULL")


def station_velocity(
    staged: DataFrame, key: Sequence[str] = STATION_ID_KEY
) -> DataFrame:
    """Estimate rentals and returns per station and day, dating each delta by its later reading."""
    # Readings that differ only in their coordinates give the same sums in either order.
    order = [name for name in READING_ORDER if name not in COORDINATE_COLUMNS]
    return (
        with_bike_changes(Timeline.of_labelled(staged, key, STATION_NAME_KEY), order)
        .filter("prev_free_bikes IS NOT NULL")
        .groupBy(*STATION_NAME_KEY, _report_date())
        .agg(
            F.sum("rentals").alias("estimated_rentals"),
            F.sum("returns").alias("estimated_returns"),
        )
        .withColumn("total_velocity", F.expr("estimated_rentals + estimated_returns"))
    )


def morning_total_aggs() -> list[Column]:
    return [
        F.sum("rentals").alias("total_morning_rentals"),
        F.sum("returns").alias("total_morning_returns"),
    ]


def flow_category(ratio: float) -> Column:
    rentals = F.col("total_morning_rentals")
    returns = F.col("total_morning_returns")
    return label_dominant(rentals, returns, ratio, FLOW_LABELS)


def commuter_flow(
    staged: DataFrame,
    key: Sequence[str] = STATION_ID_KEY,
    hour_range: tuple[int, int] = MORNING_HOURS,
    ratio: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Label stations as sources or sinks of bikes, based on deltas within each UTC morning."""
    morning_readings = staged.filter(utc_hour("reported_at").between(*hour_range))
    with_day = morning_readings.withColumn("morning", period("reported_at", DAY))
    return (
        station_deltas(with_day, [*key, "morning"])
        .groupBy(*STATION_LOCATION_KEY)
        .agg(*morning_total_aggs())
        .withColumn("flow_category", flow_category(ratio))
    )


def station_personas(velocity: DataFrame, ratio: float = DOMINANCE_RATIO) -> DataFrame:
    """Label stations by comparing their mean daily activity on weekends and weekdays.

    ``velocity`` is the velocity mart. A day type with no rows counts as zero activity.
    """
    totals = (
        velocity.withColumn("weekend", is_weekend("date"))
        .groupBy(*STATION_NAME_KEY)
        .agg(
            F.expr("sum(IF(weekend, 0, total_velocity)) AS weekday_total"),
            F.expr("sum(IF(weekend, total_velocity, 0)) AS weekend_total"),
            F.expr("greatest(count_if(NOT weekend), 1) AS weekdays"),
            F.expr("greatest(count_if(weekend), 1) AS weekend_days"),
        )
    )
    # Cross-multiply to compare the two means without rounding error.
    weekend_scaled = F.expr("weekend_total * weekdays")
    weekday_scaled = F.expr("weekday_total * weekend_days")
    return totals.select(
        *STATION_NAME_KEY,
        F.expr("weekday_total / weekdays AS avg_weekday_activity"),
        F.expr("weekend_total / weekend_days AS avg_weekend_activity"),
        label_dominant(weekend_scaled, weekday_scaled, ratio, PERSONA_LABELS).alias(
            "persona"
        ),
    )


def rebalancing_needs(
    staged: DataFrame, today: dt.date, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute how often each station was empty or full since ``lookback_days`` before ``today``."""
    return (
        staged.filter(
            F.col("reported_at") >= utc_midnight(today - dt.timedelta(lookback_days))
        )
        .groupBy(*STATION_LOCATION_KEY)
        .agg(
            F.expr("count(*) AS total_snapshots"),
            F.expr("count_if(free_bikes = 0) AS empty_snapshots"),
            F.expr("count_if(empty_slots = 0) AS full_snapshots"),
        )
        .withColumns(
            {
                "percent_empty": percent("empty_snapshots", "total_snapshots"),
                "percent_full": percent("full_snapshots", "total_snapshots"),
            }
        )
    )


def neighborhood_density(latest_health: DataFrame, decimals: int = 2) -> DataFrame:
    """Aggregate current bikes and capacity per grid cell from the latest-health mart.

    Two decimal places of a degree give cells of about a kilometre.
    """
    return (
        latest_health.groupBy(
            "city",
            snap_to_grid("latitude", decimals).alias("grid_lat"),
            snap_to_grid("longitude", decimals).alias("grid_lon"),
        )
        .agg(
            F.count("station_id").alias("total_stations"),
            F.sum("free_bikes").alias("current_free_bikes"),
            F.sum("slots").alias("current_capacity"),
        )
        .withColumn(
            "percent_bikes_available", percent("current_free_bikes", "current_capacity")
        )
    )


def hourly_baseline(
    staged: DataFrame, today: dt.date, key: Sequence[str] = STATION_ID_KEY
) -> DataFrame:
    """Compute the bike count mean and sample stddev per station and hour of day, before ``today``."""
    return (
        staged.filter(F.col("reported_at") < utc_midnight(today))
        .groupBy(*key, utc_hour("reported_at").alias("hour_of_day"))
        .agg(
            F.count("free_bikes").alias("readings"),
            F.avg("free_bikes").alias("avg_bikes"),
            F.stddev_samp("free_bikes").alias("stddev_bikes"),
        )
    )


def detect_anomalies(
    readings: DataFrame,
    baseline: DataFrame,
    key: Sequence[str] = STATION_ID_KEY,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return readings more than ``threshold`` standard deviations from their ``hourly_baseline``."""
    return (
        readings.withColumn("hour_of_day", utc_hour("reported_at"))
        .join(baseline, [*key, "hour_of_day"])
        .withColumn("z_score", z_score("free_bikes", "avg_bikes", "stddev_bikes"))
        .filter(is_outlier("z_score", threshold))
    )


def station_anomalies(
    staged: DataFrame,
    latest_health: DataFrame,
    today: dt.date,
    key: Sequence[str] = STATION_ID_KEY,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return stations in the latest-health mart whose bike count is an outlier for that hour of day."""
    latest_readings = latest_health.withColumnRenamed("last_updated", "reported_at")
    return detect_anomalies(
        latest_readings, hourly_baseline(staged, today, key), key, threshold
    ).selectExpr(
        *STATION_NAME_KEY,
        "free_bikes AS current_bikes",
        "avg_bikes AS historical_avg_for_hour",
        "stddev_bikes",
        "z_score",
    )


def station_scorecard(
    latest_health: DataFrame,
    personas: DataFrame,
    flow: DataFrame,
    rebalancing: DataFrame,
    anomalies: DataFrame,
    key: Sequence[str] = STATION_ID_KEY,
) -> DataFrame:
    """Join five marts into one dashboard row per station.

    A renamed or moved station has several rows in some marts; the one matching its current name
    and location is used.
    """
    scorecard = latest_health.select(*STATION_LOCATION_KEY, "last_updated", "status")
    for mart, join_keys, value_columns in (
        (personas, STATION_NAME_KEY, ["persona"]),
        (flow, STATION_LOCATION_KEY, ["flow_category"]),
        (rebalancing, STATION_LOCATION_KEY, ["percent_empty", "percent_full"]),
        (anomalies, key, ["z_score"]),
    ):
        scorecard = join_lookup(
            scorecard, mart.select(*join_keys, *value_columns), join_keys, "left"
        )
    return scorecard.drop(*COORDINATE_COLUMNS)
