"""Station time series reports: version history, gaps, stockouts and time-weighted service levels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.measures import station_status
from spokehouse.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    elapsed,
    period,
    add_seconds,
    utc_date,
)
from spokehouse.operators.rows import greatest_per_key
from spokehouse.operators.timeline import Timeline
from spokehouse.schemas import (
    COUNT_COLUMNS,
    COORDINATE_COLUMNS,
    READING_KEY,
    STATION_KEY,
)

POLL_INTERVAL = 30 * MINUTE
# Maximum time to forward-fill a reading when no newer one arrives.
MAX_FORWARD_FILL = 6 * HOUR

_CORRECTION_ORDER = ("ingestion_timestamp", *COUNT_COLUMNS)


def deduplicate_readings(staged: DataFrame) -> Timeline:
    """Deduplicate readings by station and timestamp, keeping the most recently ingested counts."""
    readings = Timeline.of(staged.select(*READING_KEY, *_CORRECTION_ORDER), STATION_KEY)
    return readings.apply(
        lambda df: greatest_per_key(df, READING_KEY, _CORRECTION_ORDER)
    )


def station_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station table with a new version for each change of name, location or capacity."""
    tracked_columns = ["name", *COORDINATE_COLUMNS, "slots"]
    dedup_order = ["ingestion_timestamp", "slots", "name", *COORDINATE_COLUMNS]
    complete_readings = staged.filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL AND slots IS NOT NULL"
    )
    versions = (
        Timeline.of(complete_readings.select(*READING_KEY, *dedup_order), STATION_KEY)
        .apply(lambda df: greatest_per_key(df, READING_KEY, dedup_order))
        .runs(["reported_at"], same=tracked_columns, following=["reported_at"])
    )
    return versions.rows().selectExpr(
        *STATION_KEY,
        "run_number AS version",
        *tracked_columns,
        "reported_at AS valid_from",
        "next_reported_at AS valid_to",
        "run_rows AS readings",
    )


def network_growth(staged: DataFrame, min_inactive_days: int = 3) -> DataFrame:
    """Count stations opened, closed and in service for each city and date on which its network changed.

    Stations present on a city's first date count as ``opening_stock``, as their opening dates are
    unknown. Other stations open on the date they are first polled. A station closes the day after its
    last new reading, provided its city kept reporting for at least ``min_inactive_days`` more days.
    Ingestion dates are used because station clocks may be heavily skewed.
    """
    date = utc_date("ingestion_timestamp")
    cohorts = (
        staged.groupBy(*STATION_KEY)
        .agg(F.min(date).alias("first_day"), F.max(date).alias("last_day"))
        .groupBy("city", "first_day", "last_day")
        .agg(F.count("*").alias("stations"))
    )
    city_window = Window.partitionBy("city")
    inactive_days = F.datediff(F.max("last_day").over(city_window), "last_day")
    open_kind = F.when(
        F.col("first_day") == F.min("first_day").over(city_window), "opening_stock"
    ).otherwise("opened")
    kinds = ("opening_stock", "opened", "closed")
    return (
        cohorts.withColumns(
            {
                "arrival": open_kind,
                "departure": F.when(inactive_days >= min_inactive_days, "closed"),
            }
        )
        .selectExpr(
            "*",
            "stack(2, first_day, arrival, date_add(last_day, 1), departure) AS (date, kind)",
        )
        .filter("kind IS NOT NULL")
        .groupBy("city", "date")
        .agg(
            *(
                F.expr(f"sum(IF(kind = '{kind}', stations, 0)) AS {kind}")
                for kind in kinds
            )
        )
        .withColumn(
            "in_service",
            F.expr("sum(opening_stock + opened - closed)").over(
                city_window.orderBy("date")
            ),
        )
    )


def stockout_episodes(staged: DataFrame) -> DataFrame:
    """Return each continuous period in which a station was empty or full; the last may be ongoing."""
    episodes = (
        deduplicate_readings(staged)
        .apply(lambda df: df.withColumn("status", station_status()))
        .runs(["reported_at"], same=["status"], following=["reported_at"])
        .rows()
    )
    return (
        episodes.filter("status != 'Healthy'")
        .selectExpr(
            *STATION_KEY,
            "reported_at AS started_at",
            "status",
            "next_reported_at AS ended_at",
            "run_rows AS readings",
        )
        .withColumn("minutes", elapsed("started_at", "ended_at"))
    )


def _find_gaps(staged: DataFrame, key: list[str], threshold_seconds: int) -> DataFrame:
    """Find consecutive timestamps for each key that are more than ``threshold_seconds`` apart.

    Such a gap cannot fit inside one period of that length, so the window needs only each period's
    first and last timestamp. Rows per key are thus bounded by the number of periods.
    """
    periods = staged.groupBy(
        *key, period("reported_at", threshold_seconds).alias("period")
    ).agg(F.min("reported_at").alias("gap_end"), F.max("reported_at").alias("last"))
    gap_start = F.lag("last").over(Window.partitionBy(key).orderBy("period"))
    return periods.select(*key, gap_start.alias("gap_start"), "gap_end").filter(
        F.col("gap_end") > add_seconds("gap_start", threshold_seconds)
    )


def reporting_gaps(
    staged: DataFrame, gap_minutes: int = 90, margin_minutes: int = 15
) -> DataFrame:
    """Find gaps in each station's readings and flag those that coincide with a city-wide outage.

    The margin at both ends allows for other stations' readings in the same poll. A station's gap
    starts at one of its city's readings, so a matching outage must start within the margin after it.
    This turns the range join into an equi-join on time buckets.
    """
    gap_seconds = gap_minutes * MINUTE
    margin_seconds = margin_minutes * MINUTE
    if not 0 < 2 * margin_seconds < gap_seconds:
        raise ValueError("The two margins must be positive and shorter than the gap")
    gaps = _find_gaps(staged, list(STATION_KEY), gap_seconds).withColumn(
        "near", period("gap_start", margin_seconds)
    )
    start_bucket = period("gap_start", margin_seconds)
    outages = _find_gaps(staged, ["city"], gap_seconds - 2 * margin_seconds).select(
        F.col("city").alias("silent_city"),
        F.explode(F.array(start_bucket - 1, start_bucket)).alias("silent_near"),
        add_seconds("gap_start", -margin_seconds).alias("silent_after"),
        add_seconds("gap_end", margin_seconds).alias("silent_before"),
    )
    join_condition = F.expr("""city = silent_city AND near = silent_near
           AND gap_start > silent_after AND gap_end < silent_before""")
    return gaps.join(outages, join_condition, "left").select(
        *STATION_KEY,
        "gap_start",
        "gap_end",
        elapsed("gap_start", "gap_end").alias("minutes"),
        F.expr("silent_city IS NOT NULL AS city_silent"),
    )


def split_intervals_by_period(
    readings: DataFrame, period_seconds: int, longest_hold: int
) -> DataFrame:
    """Split the interval from each reading to its ``next_reported_at`` into periods of ``period_seconds``.

    Adds the ``period`` index and ``held``, the interval's overlap with that period in microseconds.
    """
    period_micros = period_seconds * MICROS_PER_SECOND
    end = F.least("next_reported_at", add_seconds("reported_at", longest_hold))
    inclusive_end = F.timestamp_micros(F.unix_micros(end) - 1)
    periods = F.sequence(
        period("reported_at", period_seconds), period(inclusive_end, period_seconds)
    )
    period_start_micros = F.col("period") * period_micros
    overlap_micros = F.least(
        F.unix_micros(end), period_start_micros + period_micros
    ) - F.greatest(F.unix_micros("reported_at"), period_start_micros)
    return (
        readings.filter("next_reported_at IS NOT NULL")
        .withColumn("period", F.explode(periods))
        .withColumn("held", overlap_micros)
    )


def time_weighted_availability(
    staged: DataFrame, longest_hold: int = MAX_FORWARD_FILL
) -> DataFrame:
    """Compute daily service levels per station, weighting each reading by its duration."""
    readings = (
        deduplicate_readings(staged)
        .walk(["reported_at"], following=["reported_at"])
        .rows()
    )
    micros_per_minute = MINUTE * MICROS_PER_SECOND
    return (
        split_intervals_by_period(
            readings.filter("free_bikes IS NOT NULL"), DAY, longest_hold
        )
        .groupBy(
            *STATION_KEY, F.expr("date_from_unix_date(CAST(period AS INT)) AS date")
        )
        .agg(
            F.expr(f"sum(held) / {micros_per_minute} AS covered_minutes"),
            F.expr(
                "sum(CAST(held AS DOUBLE) * free_bikes) / sum(held) AS avg_free_bikes"
            ),
            F.expr(
                f"sum(IF(free_bikes = 0, held, 0)) / {micros_per_minute} AS empty_minutes"
            ),
            F.expr(
                f"sum(IF(empty_slots = 0, held, 0)) / {micros_per_minute} AS full_minutes"
            ),
        )
    )


def docked_bikes_timeline(
    staged: DataFrame, step: int = POLL_INTERVAL, longest_hold: int = MAX_FORWARD_FILL
) -> DataFrame:
    """Resample docked bikes per city and estimate bikes in use as the difference from the daily peak.

    Each reading is forward-filled into the time slots before the next one, avoiding a join to a time grid.
    """

    def ceil_to_slot(timestamp: Column | str) -> Column:
        return period(F.timestamp_micros(F.unix_micros(timestamp) - 1), step) + 1

    timeline = Timeline.of(staged.filter("free_bikes IS NOT NULL"), STATION_KEY)
    intervals = timeline.walk(
        ["reported_at", "ingestion_timestamp", "free_bikes"], following=["reported_at"]
    )
    end = F.least("next_reported_at", add_seconds("reported_at", longest_hold))
    totals = (
        intervals.rows()
        .withColumns({"slot": ceil_to_slot("reported_at"), "until": ceil_to_slot(end)})
        .filter("until > slot")
        .selectExpr("city", "free_bikes", "explode(sequence(slot, until - 1)) AS slot")
        .groupBy("city", F.timestamp_seconds(F.col("slot") * step).alias("slot_at"))
        .agg(F.count("*").alias("stations"), F.sum("free_bikes").alias("docked_bikes"))
    )
    daily_peak = F.max("docked_bikes").over(
        Window.partitionBy("city", utc_date("slot_at"))
    )
    return totals.withColumn("bikes_in_use", daily_peak - F.col("docked_bikes"))
