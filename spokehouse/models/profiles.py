"""Daily usage profile vectors per station, used by clustering and similarity search."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import utc_hour
from spokehouse.schemas import STATION_KEY

BLOCKS_PER_DAY = 12
# Floating-point sums are order-dependent; round so that identical usage patterns give identical vectors.
_DIGITS = 12


def station_profiles(staged: DataFrame) -> DataFrame:
    """Compute each station's mean fill ratio per two-hour UTC block, centred on the mean of the twelve blocks.

    Stations are dropped unless they have readings in every block.
    """
    block_means = ", ".join(
        f"avg(IF(block = {block}, fill, NULL))" for block in range(BLOCKS_PER_DAY)
    )
    daily_mean = (
        f"aggregate(means, 0D, (total, mean) -> total + mean) / {BLOCKS_PER_DAY}"
    )
    return (
        staged.filter("slots > 0 AND free_bikes >= 0")
        .select(
            *STATION_KEY,
            F.floor(utc_hour("reported_at") * BLOCKS_PER_DAY / 24).alias("block"),
            F.expr("least(free_bikes / slots, 1D) AS fill"),
        )
        .groupBy(*STATION_KEY)
        .agg(F.count("*").alias("readings"), F.expr(f"array({block_means}) AS means"))
        .withColumn("level", F.expr(daily_mean))
        .filter("level IS NOT NULL")
        .selectExpr(
            *STATION_KEY,
            "readings",
            f"transform(means, m -> round(m - level, {_DIGITS})) AS profile",
        )
    )


def sample_representative_profiles(
    profiles: DataFrame, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to roughly ``sample_size`` distinct profiles and the number of stations each represents.

    The sample only guides a search that still covers every station. Sampling is hash-based, so the
    same input always yields the same profiles in the same order.
    """
    distinct_df = profiles.groupBy("profile").agg(F.count("*").alias("stations"))
    sample_rate = sample_size / max(distinct_df.count(), 1)
    sampled = (
        distinct_df.withColumn(
            "draw", F.expr(f"(xxhash64(profile) / {2**64}D + 0.5) / stations")
        )
        .filter(F.col("draw") <= sample_rate)
        .orderBy("draw", "profile")
        .limit(2 * sample_size)
        .collect()
    )
    vectors = np.array([row.profile for row in sampled]).reshape(-1, BLOCKS_PER_DAY)
    return vectors, np.array([max(row.stations, 1 / sample_rate) for row in sampled])
