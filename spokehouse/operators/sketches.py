"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.times import elapsed, utc_date, utc_hour, utc_weekday

# 2**14 registers take a byte each and give a standard error of 0.8%.
SKETCH_BITS = 14
# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def daily_station_sketches(staged: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of active and ever-empty stations for each city and day."""
    # Hash the IDs first because sketches ignore empty strings.
    station_hash = F.xxhash64("station_id")
    return (
        staged.groupBy(
            "city", utc_date("reported_at").alias("date"), station_hash.alias("station")
        )
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("bool_or(free_bikes = 0) AS was_empty"),
        )
        .groupBy("city", "date")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_agg("station", SKETCH_BITS).alias("active"),
            F.hll_sketch_agg(F.expr("IF(was_empty, station, NULL)"), SKETCH_BITS).alias(
                "ever_empty"
            ),
        )
    )


def weekly_station_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active and ever-empty stations per city over a trailing seven-day window."""
    week_window = (
        Window.partitionBy("city").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    # An unmerged sketch's estimate depends on insertion order. After a union with itself, it depends
    # only on the registers, so the result is independent of the table's physical layout.
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.hll_union(name, name)).over(week_window)
        ).alias(f"{name}_7d")
        for name in ("active", "ever_empty")
    ]
    return sketches.select("city", "date", "readings", *estimates)


def _percentile_columns(column: str, *percentiles: int) -> list[Column]:
    """Build ``p<percentile>`` columns. They share one sketch, so the estimates are monotonic."""
    estimates = F.percentile_approx(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)]


def lag_percentiles(staged: DataFrame) -> DataFrame:
    """Compute ingestion lag percentiles in seconds per city, plus an overall row with a null city."""
    lags = staged.select(
        "city", elapsed("reported_at", "ingestion_timestamp", 1).alias("lag")
    )
    aggregations = [
        F.count("*").alias("readings"),
        *_percentile_columns("lag", 50, 90, 99),
        F.max("lag").alias("max_lag"),
    ]
    by_city = lags.groupBy("city").agg(*aggregations)
    return by_city.unionByName(lags.agg(*aggregations), allowMissingColumns=True)


def fill_bands(staged: DataFrame) -> DataFrame:
    """Compute p10, p50 and p90 of the station fill ratio by city, weekday (Sunday = 0) and hour."""
    return (
        staged.filter("slots > 0 AND free_bikes >= 0")
        .withColumn("fill", F.expr("free_bikes / slots"))
        .groupBy(
            "city",
            utc_weekday("reported_at").alias("day_of_week"),
            utc_hour("reported_at").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("readings"), *_percentile_columns("fill", 10, 50, 90))
    )
