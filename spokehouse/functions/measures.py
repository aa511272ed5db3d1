"""Metric and label expressions shared across reports."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores this close to a threshold count as equal to it, so rounding error can't trigger an alert.
SCORE_TOLERANCE = 1e-9


def station_status() -> Column:
    """Return ``Empty`` for 0 bikes, else ``Full`` for 0 free docks, else ``Healthy``. Null is not treated as 0."""
    return F.expr(
        "CASE WHEN free_bikes = 0 THEN 'Empty' WHEN empty_slots = 0 THEN 'Full' ELSE 'Healthy' END"
    )


def positive_difference(left: str, right: str) -> Column:
    """Return ``left - right``, or 0 if the difference is negative or either count is null."""
    return F.expr(f"greatest(CAST({left} AS BIGINT) - {right}, 0)")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, or null if the total is 0."""
    return F.try_divide(F.try_multiply(part, F.lit(100.0)), total)


def z_score(value: str, mean: str, stddev: str) -> Column:
    """Return the absolute z-score: 0 if the history is constant, null if there is no history."""
    return F.expr(f"IF({stddev} = 0, 0D, abs({value} - {mean}) / {stddev})")


def is_outlier(score: str, threshold: float) -> Column:
    return F.col(score) > threshold + SCORE_TOLERANCE


def label_dominant(
    first: Column, second: Column, ratio: float, labels: tuple[str, str, str]
) -> Column:
    """Label which of two integer values strictly exceeds ``ratio`` times the other, or neither.

    The ratio is applied as an exact fraction, so rounding error never breaks a tie.
    """
    exact_ratio = Fraction(str(ratio))
    first = first.cast("decimal(30, 0)")
    second = second.cast("decimal(30, 0)")
    return (
        F.when(
            first * exact_ratio.denominator > second * exact_ratio.numerator, labels[0]
        )
        .when(
            second * exact_ratio.denominator > first * exact_ratio.numerator, labels[1]
        )
        .otherwise(labels[2])
    )


def snap_to_grid(coordinate: str, digits: int) -> Column:
    """Snap a coordinate to the nearest map grid line.

    Scaling first rounds the underlying double: 8.165 is stored as 8.16499... and rounds to 8.16,
    whereas Spark's ``round(x, 2)`` rounds its decimal representation and returns 8.17.
    """
    scale = 10.0**digits
    return F.round(F.col(coordinate) * scale) / scale + 0.0
