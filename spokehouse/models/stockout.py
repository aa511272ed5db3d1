"""Predict the probability of a near-term stockout at stations that currently have bikes."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import (
    HOUR,
    elapsed,
    is_weekend,
    utc_midnight,
    add_seconds,
    utc_hour,
)
from spokehouse.models.linear import fit_logistic
from spokehouse.operators.availability import deduplicate_readings
from spokehouse.operators.rows import join_lookup
from spokehouse.operators.timeline import Timeline
from spokehouse.schemas import READING_KEY, STATION_KEY
from spokehouse.session import materialized

_SLOT_KEY = [*STATION_KEY, "weekend", "hour"]
# Prior weight, in hours, for smoothing a time slot's statistics towards the station's baseline.
_PRIOR_HOURS = 6
# The margin is the expected bike count's distance from zero, in units of volatility (swing).
_FEATURES = {
    "log_bikes": "ln(free_bikes)",
    "scarcity": "4 / free_bikes",
    "log_swing": "ln(swing)",
    "margin": "asinh((free_bikes + drift) / swing)",
    "log_emptying": "ln(emptying)",
}
_DEFAULT_SLOT_STATS = {"drift": 0.0, "swing": 2.0, "emptying": 0.1}


def stockout_risk(
    staged: DataFrame, day: dt.date, horizon: int = 2 * HOUR
) -> DataFrame:
    """Predict the ``probability`` of a stockout within ``horizon`` seconds for readings from ``day`` on.

    The logistic regression uses the current bike count and the station's typical drift and
    volatility at that time of day. It is trained only on readings before ``day``. ``ran_empty`` is
    the observed label, so only readings followed by another within the horizon are returned.
    """
    is_past = F.col("reported_at") < utc_midnight(day)
    is_label_complete = add_seconds("reported_at", horizon) < utc_midnight(day)
    history = materialized(
        _with_outcomes(staged.filter(is_past), horizon)
        .apply(
            lambda df: _with_slot_stats(
                _aggregate_outcomes(df.filter(is_label_complete)), horizon
            )
        )
        .rows()
    )
    features = {name: F.expr(expr) for name, expr in _FEATURES.items()}
    training_df = history.filter("free_bikes > 0").withColumns(features)
    probability = fit_logistic(
        training_df, list(features), trials="readings", events="ran_empty"
    )
    slot_stats = history.select(*_SLOT_KEY, *_DEFAULT_SLOT_STATS).distinct()
    scoring_df = (
        _with_outcomes(staged.filter(~is_past), horizon).rows().filter("free_bikes > 0")
    )
    return (
        join_lookup(scoring_df, slot_stats, _SLOT_KEY, "left")
        .fillna(_DEFAULT_SLOT_STATS)
        .withColumns(features)
        .select(*READING_KEY, "ran_empty", probability.alias("probability"))
    )


def _with_outcomes(staged: DataFrame, horizon: int) -> Timeline:
    """Keep readings followed by another within the horizon, adding the ``ran_empty`` label and time slot."""
    horizon_end = add_seconds("reported_at", horizon)
    derived_columns = {
        "ran_empty": (F.col("upcoming_empty_at") <= horizon_end).eqNullSafe(True),
        "weekend": is_weekend("reported_at"),
        "hour": utc_hour("reported_at"),
    }
    return (
        deduplicate_readings(staged)
        .apply(
            lambda df: df.withColumn(
                "empty_at", F.expr("IF(free_bikes = 0, reported_at, NULL)")
            )
        )
        .walk(
            ["reported_at"],
            following=["reported_at", "free_bikes"],
            upcoming=["empty_at"],
        )
        .apply(
            lambda df: df.filter(F.col("next_reported_at") <= horizon_end).withColumns(
                derived_columns
            )
        )
    )


def _aggregate_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes by station, time slot and bike count."""
    return (
        outcomes.filter("free_bikes >= 0")
        .withColumn(
            "change",
            F.expr("IF(next_free_bikes >= 0, 1D * next_free_bikes - free_bikes, 0)"),
        )
        .groupBy(*_SLOT_KEY, "free_bikes")
        .agg(
            F.sum(elapsed("reported_at", "next_reported_at", HOUR)).alias("hours"),
            F.expr("count(*) AS readings"),
            F.expr("count_if(ran_empty) AS ran_empty"),
            F.expr("count_if(next_free_bikes = 0) AS emptied"),
            F.expr("sum(change) AS change"),
            F.expr("sum(change * change) AS squares"),
        )
    )


def _with_slot_stats(outcome_totals: DataFrame, horizon: int) -> DataFrame:
    """Add the bike count's ``drift`` and volatility (``swing``) over a horizon starting in each time slot.

    ``emptying`` is the station's smoothed rate of going from one or two bikes to zero by the next reading.
    """
    horizon_hours = horizon / HOUR
    station_window = "OVER (PARTITION BY city, station_id)"
    horizon_window = f"""OVER (PARTITION BY city, station_id, weekend ORDER BY hour
                       RANGE BETWEEN CURRENT ROW AND {round(horizon_hours)} FOLLOWING)"""
    prior_var = (
        f"(sum(squares) {station_window} + 1) / (sum(hours) {station_window} + 1)"
    )
    weight = f"(sum(hours) {horizon_window} + {_PRIOR_HOURS})"

    def sum_when_low_stock(name: str) -> str:
        return f"sum(IF(free_bikes IN (1, 2), {name}, 0)) {station_window}"

    return outcome_totals.selectExpr(
        *_SLOT_KEY,
        "free_bikes",
        "readings",
        "ran_empty",
        f"{horizon_hours}D * sum(change) {horizon_window} / {weight} AS drift",
        f"sqrt({horizon_hours}D * (sum(squares) {horizon_window} + {_PRIOR_HOURS} * {prior_var}) / {weight}) AS swing",
        f"({sum_when_low_stock('emptied')} + 1) / ({sum_when_low_stock('readings')} + 10) AS emptying",
    )
