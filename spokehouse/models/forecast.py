"""Day-ahead hourly forecasts of available bikes per station, made at the preceding midnight."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import (
    HOUR,
    is_weekend,
    utc_midnight,
    period_start,
    utc_date,
    utc_hour,
)
from spokehouse.models.linear import fit_linear
from spokehouse.schemas import STATION_KEY
from spokehouse.session import materialized

# Pseudo-count of readings that shrinks each hour's lift towards zero.
_PRIOR_READINGS = 4
# Decay time constants for the last observed deviation from the baseline; the regression weights all three.
_DECAY_HOURS = (3, 12, 48)
_FEATURES = {
    "usual_for_hour": "any_day_lift",
    "usual_for_hour_and_day": "same_day_lift",
    **{
        f"{name}_{hours}h": f"coalesce(({lift}) * exp((last.clock - clock) / {hours}), 0)"
        for name, lift in (
            ("last_seen", "last.actual - baseline"),
            ("last_usual", "last.lift"),
        )
        for hours in _DECAY_HOURS
    },
}


def forecast_bikes(staged: DataFrame, day: dt.date) -> DataFrame:
    """Forecast all 24 hours of ``day`` for each station with earlier readings.

    ``baseline`` is the station's historical mean, and ``predicted`` adjusts it using the station's
    typical lift at that hour and its last observed state. Every earlier day is used for training,
    with features computed only from the days before it. ``actual`` is the observed mean, where
    available; no other column depends on readings from ``day`` onwards.
    """
    features_df = materialized(_with_features(_aggregate_station_hours(staged, day)))
    is_past = F.col("hour_start") < utc_midnight(day)
    train_df = features_df.filter(is_past).withColumn(
        "lift", F.expr("actual - baseline")
    )
    predicted = F.col("baseline") + fit_linear(train_df, list(_FEATURES), "lift")
    return features_df.filter(~is_past).select(
        *STATION_KEY,
        "hour_start",
        "actual",
        "baseline",
        F.greatest(predicted, F.lit(0.0)).alias("predicted"),
    )


def _aggregate_station_hours(staged: DataFrame, day: dt.date) -> DataFrame:
    """Aggregate readings by station and hour, including a row for every hour of ``day``.

    With one row per station-hour, downstream window sizes are bounded by the length of the history.
    """
    readings_df = staged.filter("free_bikes >= 0").filter(
        F.col("reported_at") < utc_midnight(day + dt.timedelta(1))
    )
    day_start = F.unix_seconds(utc_midnight(day))
    forecast_hours_df = (
        readings_df.select(*STATION_KEY)
        .distinct()
        .withColumn(
            "second",
            F.explode(F.sequence(day_start, day_start + 23 * HOUR, F.lit(HOUR))),
        )
        .select(*STATION_KEY, F.timestamp_seconds("second").alias("reported_at"))
    )
    return (
        readings_df.unionByName(forecast_hours_df, allowMissingColumns=True)
        .groupBy(*STATION_KEY, period_start("reported_at", HOUR).alias("hour_start"))
        .agg(
            F.sum("free_bikes").alias("bikes"), F.count("free_bikes").alias("readings")
        )
    )


def _with_features(hourly_df: DataFrame) -> DataFrame:
    def prior_days_window(*extra_keys: str) -> str:
        partition_keys = ", ".join([*STATION_KEY, *extra_keys])
        return f"""OVER (PARTITION BY {partition_keys} ORDER BY date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    def lift_expr(*extra_keys: str) -> str:
        bikes, readings = (
            f"sum({name}) {prior_days_window(*extra_keys)}"
            for name in ("bikes", "readings")
        )
        return f"coalesce(({bikes} - {readings} * baseline) / ({readings} + {_PRIOR_READINGS}), 0)"

    baseline = f"try_divide(sum(bikes) {prior_days_window()}, sum(readings) {prior_days_window()})"
    state = "named_struct('clock', clock, 'actual', actual, 'lift', any_day_lift)"
    return (
        hourly_df.withColumns(
            {
                "date": utc_date("hour_start"),
                "hour": utc_hour("hour_start"),
                "weekend": is_weekend("hour_start"),
                "clock": F.unix_seconds("hour_start") / HOUR,
                "actual": F.try_divide("bikes", "readings"),
            }
        )
        .selectExpr("*", f"{baseline} AS baseline")
        .selectExpr(
            "*",
            f"{lift_expr('hour')} AS any_day_lift",
            f"{lift_expr('hour', 'weekend')} AS same_day_lift",
        )
        .selectExpr("*", f"max({state}) {prior_days_window()} AS last")
        .filter("baseline IS NOT NULL")
        .selectExpr(
            *STATION_KEY,
            "hour_start",
            "actual",
            "baseline",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
