"""Detect station faults that a single anomalous bike count would not reveal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import DAY, period
from spokehouse.operators.availability import deduplicate_readings
from spokehouse.operators.timeline import Timeline
from spokehouse.schemas import STATION_KEY
from spokehouse.session import checkpoint_reliably

# Maps each fault to its metric column and a minimum spread, needed when a healthy fleet has no variation.
_FAULTS = {
    "stuck_sensor": ("stillness", 1.0),
    "dead_docks": ("missing_share", 0.05),
    "unrentable_bikes": ("floor_pile_up", 0.02),
}
SUSPECT_SCORE = 3.0
# Pseudo-count of healthy readings, which prevents false positives for stations with a short history.
_PRIOR_READINGS = 48


def faulty_station_scores(
    staged: DataFrame,
    score_threshold: float = SUSPECT_SCORE,
    recent_days: int | None = None,
) -> DataFrame:
    """Score every station for three faults and rank each city's stations, worst first.

    * Stuck sensor: the bike count stays constant far longer than the station's change rate predicts.
    * Dead docks: some capacity is reported as neither a bike nor a free dock.
    * Unrentable bikes: the count varies but keeps returning to the same minimum above 0.

    The baseline is estimated from the whole fleet. A score is a metric's distance above the median,
    divided by the distance from the median to the 90th percentile. ``likely_fault`` is the
    highest-scoring fault if its score exceeds ``score_threshold``.

    The full history is used by default. ``recent_days`` limits the dead dock and unrentable bike
    metrics to that many of each station's most recent days, which detects new faults sooner.
    """
    valid_df = staged.filter("free_bikes >= 0")
    metrics_df = checkpoint_reliably(
        _stuck_sensor_metrics(valid_df).join(
            _dock_and_floor_metrics(valid_df, recent_days), list(STATION_KEY)
        )
    )
    percentiles = metrics_df.agg(
        *(
            F.percentile_approx(metric, [0.5, 0.9]).alias(metric)
            for metric, _ in _FAULTS.values()
        )
    ).first()
    scores = {}
    for fault, (metric, min_spread) in _FAULTS.items():
        median, p90 = percentiles[metric] or (0.0, 0.0)
        excess = F.greatest(F.col(metric) - median, F.lit(0.0))
        scores[f"{fault}_score"] = excess / max(p90 - median, min_spread)
    fault_cases = " ".join(f"WHEN {fault}_score THEN '{fault}'" for fault in _FAULTS)
    scored_df = (
        metrics_df.withColumns(scores)
        .withColumn("score", F.greatest(*scores))
        .selectExpr(
            "*",
            f"IF(score > {score_threshold}, CASE score {fault_cases} END, NULL) AS likely_fault",
            "-score AS health",
        )
    )
    ranked_df = (
        Timeline.of(scored_df, ["city"])
        .walk(["health", "station_id"], numbered=True)
        .rows()
    )
    return ranked_df.selectExpr(
        *STATION_KEY,
        "position AS rank",
        "score",
        "likely_fault",
        *scores,
        "readings",
        "longest_unchanged",
        "missing_docks",
        "lowest_bikes",
    )


def _stuck_sensor_metrics(readings_df: DataFrame) -> DataFrame:
    """Compare each station's longest constant-count run with the longest expected from its change rate.

    Runs at 0 bikes are stockouts, not faults, unless the station never reported any other count.
    """
    runs_df = (
        deduplicate_readings(readings_df)
        .runs(["reported_at"], same=["free_bikes"])
        .rows()
    )
    change_rate = f"(changes + {_PRIOR_READINGS} / 3) / (readings - longest_unchanged + {_PRIOR_READINGS})"
    return (
        runs_df.groupBy(*STATION_KEY)
        .agg(
            F.expr("sum(run_rows) AS readings"),
            F.expr("count(*) - 1 AS changes"),
            F.expr(
                "coalesce(max(IF(free_bikes > 0, run_rows, NULL)), max(run_rows)) AS longest_unchanged"
            ),
        )
        .withColumn(
            "stillness", F.expr(f"longest_unchanged * {change_rate} / ln(2 + changes)")
        )
    )


def _dock_and_floor_metrics(
    readings_df: DataFrame, recent_days: int | None
) -> DataFrame:
    """Compute each station's missing docks and its excess share of readings at the minimum bike count."""
    missing_docks = "CAST(slots AS BIGINT) - free_bikes - empty_slots"
    station_window = "OVER (PARTITION BY city, station_id)"
    counts_df = readings_df.groupBy(
        *STATION_KEY, period("reported_at", DAY).alias("day"), "free_bikes"
    ).agg(
        F.expr("count(*) AS seen"),
        F.expr(f"count(IF(slots > 0, {missing_docks}, NULL)) AS sized"),
        F.expr(f"sum(IF(slots > 0, greatest({missing_docks}, 0), 0)) AS missing"),
        F.expr(
            f"sum(IF(slots > 0, greatest({missing_docks}, 0) / slots, 0)) AS missing_shares"
        ),
        F.expr("bool_or(empty_slots > 0) AS has_docks"),
    )
    if recent_days is not None:
        counts_df = counts_df.selectExpr(
            "*", f"max(day) {station_window} - day AS age"
        ).filter(F.col("age") < recent_days)
    totals_df = (
        counts_df.selectExpr(
            "*", f"free_bikes - min(free_bikes) {station_window} AS height"
        )
        .groupBy(*STATION_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("seen", "sized", "missing", "missing_shares")
            ),
            F.expr("bool_or(has_docks) AS has_docks"),
            F.expr("min(free_bikes) AS lowest_bikes"),
            F.expr("sum(IF(height = 0, seen, 0)) AS on_floor"),
            F.expr("sum(IF(height = 1, seen, 0)) AS just_above"),
        )
    )
    # Stays low for normally fluctuating counts (rarely at the minimum) and stuck sensors (always at it).
    excess_at_min = "greatest(least(on_floor - just_above / 2, seen - on_floor), 0)"
    return totals_df.selectExpr(
        *STATION_KEY,
        "lowest_bikes",
        "IF(has_docks, try_divide(missing, sized), NULL) AS missing_docks",
        f"IF(has_docks, missing_shares / (sized + {_PRIOR_READINGS}), 0) AS missing_share",
        f"IF(lowest_bikes > 0, {excess_at_min} / (seen + {_PRIOR_READINGS}), 0) AS floor_pile_up",
    )
