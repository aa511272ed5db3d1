"""Estimate rentals lost at empty stations and returns lost at full ones.

Demand is censored: it is observed only while a station can serve it. The demand rate is therefore
estimated from the hours when each service was available and applied to the hours when it wasn't.
Some rentals and returns cancel out between polls, so the estimates are lower bounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.measures import positive_difference
from spokehouse.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    elapsed,
    is_weekend,
    utc_date,
    utc_hour,
)
from spokehouse.operators.availability import (
    MAX_FORWARD_FILL,
    POLL_INTERVAL,
    deduplicate_readings,
    split_intervals_by_period,
)
from spokehouse.operators.rows import join_lookup
from spokehouse.schemas import STATION_KEY
from spokehouse.session import materialized

# Maps each service to its unavailability condition and state name. Feeds report an unknown
# dock count as 0, so a station counts as full only if bikes occupy at least half its capacity.
_SERVICES = {
    "rentals": ("free_bikes = 0", "empty"),
    "returns": (
        "empty_slots <=> 0 AND free_bikes > 0 AND 2L * free_bikes >= coalesce(slots, 0)",
        "full",
    ),
}
# Prior weight, in hours, for smoothing a station's rate towards the scaled city rate.
_PRIOR_HOURS = 4


def unmet_demand(
    staged: DataFrame,
    max_fill_seconds: int = MAX_FORWARD_FILL,
    max_gap_seconds: int = 3 * POLL_INTERVAL,
) -> DataFrame:
    """Return minutes empty and full, and observed and lost rentals and returns, per station and day.

    Rates are estimated per station, day type (weekday or weekend) and hour. Rates with little data
    are smoothed towards the city's rate for that time, scaled by the station's overall activity.

    Readings are forward-filled for at most ``max_fill_seconds``. Intervals between readings longer
    than ``max_gap_seconds`` miss too many rides, so they are excluded from the rate estimates.
    """
    station_hours = materialized(
        _aggregate_station_hours(staged, max_fill_seconds, max_gap_seconds)
    )
    time_of_week = ["weekend", "hour"]
    sum_columns = [
        f"{service}_{suffix}" for service in _SERVICES for suffix in ("seen", "open")
    ]
    slot_totals = station_hours.groupBy(*STATION_KEY, *time_of_week).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.bool_or("has_docks").alias("has_docks"),
    )
    city_rates = station_hours.groupBy("city", *time_of_week).agg(
        *(
            F.expr(
                f"sum({service}_seen) / (sum({service}_open) + 0.5) AS {service}_city"
            )
            for service in _SERVICES
        )
    )
    window = "OVER (PARTITION BY city, station_id)"

    def build_rate_expr(service: str) -> str:
        scale = f"(sum({service}_seen) {window} + 1) / (sum({service}_open * {service}_city) {window} + 1)"
        prior_count = f"{_PRIOR_HOURS} * {scale} * {service}_city"
        return f"({service}_seen + {prior_count}) / ({service}_open + {_PRIOR_HOURS}) AS {service}_rate"

    rates = join_lookup(slot_totals, city_rates, ["city", *time_of_week]).selectExpr(
        *STATION_KEY,
        *time_of_week,
        *map(build_rate_expr, _SERVICES),
        f"bool_or(has_docks) {window} AS can_fill",
    )
    return (
        station_hours.join(rates, [*STATION_KEY, *time_of_week])
        .withColumn("full_hours", F.expr("IF(can_fill, full_hours, 0)"))
        .groupBy(*STATION_KEY, "date")
        .agg(
            *(
                F.expr(agg_expr)
                for service, (_, state) in _SERVICES.items()
                for agg_expr in (
                    f"60 * sum({state}_hours) AS {state}_minutes",
                    f"sum({service}_seen) AS observed_{service}",
                    f"sum({state}_hours * {service}_rate) AS lost_{service}",
                )
            )
        )
    )


def _aggregate_station_hours(
    staged: DataFrame, max_fill_seconds: int, max_gap_seconds: int
) -> DataFrame:
    """Aggregate each service's uptime, downtime and observed rides per station and clock hour."""
    intervals = (
        deduplicate_readings(staged.filter("free_bikes >= 0"))
        .walk(["reported_at"], following=["reported_at", "free_bikes"])
        .rows()
        .withColumns(
            {
                "rentals": positive_difference("free_bikes", "next_free_bikes"),
                "returns": positive_difference("next_free_bikes", "free_bikes"),
                "step": elapsed("reported_at", "next_reported_at", HOUR),
            }
        )
    )
    agg_exprs = ["bool_or(empty_slots > 0) AS has_docks"]
    for service, (is_unavailable, state) in _SERVICES.items():
        is_observable = f"NOT ({is_unavailable}) AND step <= {max_gap_seconds / HOUR}"
        agg_exprs += [
            f"sum(IF({is_unavailable}, hours, 0)) AS {state}_hours",
            f"sum(IF({is_observable}, hours, 0)) AS {service}_open",
            f"sum(IF({is_observable}, {service} * hours / step, 0)) AS {service}_seen",
        ]
    hour_start = F.timestamp_seconds(F.col("period") * HOUR)
    return (
        split_intervals_by_period(intervals, HOUR, max_fill_seconds)
        .withColumn("hours", F.col("held") / (HOUR * MICROS_PER_SECOND))
        .groupBy(*STATION_KEY, "period")
        .agg(*map(F.expr, agg_exprs))
        .withColumns(
            {
                "date": utc_date(hour_start),
                "weekend": is_weekend(hour_start),
                "hour": utc_hour(hour_start),
            }
        )
        .drop("period")
    )
