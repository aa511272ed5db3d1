"""Reports on how much stations are used. A station is a city and an id here, never an id alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.measures import is_outlier, percent, z_score
from spokehouse.functions.times import elapsed, utc_date, utc_hour
from spokehouse.operators import marts
from spokehouse.operators.availability import deduplicate_readings
from spokehouse.operators.rows import greatest_per_key
from spokehouse.operators.timeline import Timeline
from spokehouse.schemas import READING_KEY, STATION_KEY
from spokehouse.session import checkpoint_reliably

COUNT_ORDER = ("reported_at", "ingestion_timestamp", "free_bikes")
UNKNOWN_COUNTRY = "unknown"


def bike_changes(staged: DataFrame) -> DataFrame:
    """Readings that have a bike count, with the rentals or returns since the one before."""
    counted = staged.filter("free_bikes IS NOT NULL")
    return marts.with_bike_changes(Timeline.of(counted, STATION_KEY), COUNT_ORDER)


def busiest_stations(staged: DataFrame, top: int = 5) -> DataFrame:
    """The most active stations of each city and week, with their share of its activity."""
    date = utc_date("reported_at")
    weekly = checkpoint_reliably(
        bike_changes(staged)
        .groupBy(*STATION_KEY, F.date_sub(date, F.weekday(date)).alias("week_start"))
        .agg(F.expr("sum(rentals + returns) AS activity"))
        .filter("activity > 0")
    )
    city_week = ["city", "week_start"]
    totals = weekly.groupBy(city_week).agg(F.sum("activity").alias("city_activity"))
    # A limit on the row number is applied in every task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(city_week).orderBy(F.desc("activity"), "station_id")
    )
    return (
        weekly.withColumn("rank", rank)
        .filter(F.col("rank") <= top)
        .join(totals, city_week)
        .withColumn("percent_of_city", percent("activity", "city_activity"))
        .select(*city_week, "rank", "station_id", "activity", "percent_of_city")
    )


def city_activity_trend(staged: DataFrame) -> DataFrame:
    """Daily rentals per city, their mean over seven dates and the change from a week before."""
    daily = (
        bike_changes(staged)
        .groupBy("city", utc_date("reported_at").alias("date"))
        .agg(F.sum("rentals").alias("rentals"))
    )
    calendar = Window.partitionBy("city").orderBy(F.unix_date("date"))
    week_before = F.max("rentals").over(calendar.rangeBetween(-7, -7))
    return daily.withColumns(
        {
            "avg_7d": F.avg("rentals").over(calendar.rangeBetween(-6, 0)),
            "week_change_percent": percent(F.col("rentals") - week_before, week_before),
        }
    )


def truck_visits(
    staged: DataFrame, least_bikes: int = 5, within_minutes: int = 60
) -> DataFrame:
    """Jumps in a bike count too sudden for rides: a third of the capacity between two polls.

    ``relieved`` says whether the visit refilled an empty station or made room at a full one.
    """
    steps = (
        deduplicate_readings(staged)
        .apply(lambda rows: rows.filter("free_bikes >= 0"))
        .walk(["reported_at"], previous=["reported_at", "free_bikes", "empty_slots"])
        .rows()
        .withColumn(
            "bikes_moved", F.expr("CAST(free_bikes AS BIGINT) - prev_free_bikes")
        )
    )
    return (
        steps.filter(elapsed("prev_reported_at", "reported_at") <= within_minutes)
        .filter(F.abs("bikes_moved") >= least_bikes)
        .filter("slots > 0 AND 3 * abs(bikes_moved) >= slots")
        .selectExpr(
            *READING_KEY,
            "bikes_moved",
            "IF(bikes_moved > 0, prev_free_bikes, prev_empty_slots) <=> 0 AS relieved",
        )
    )


def commuter_flow_local(
    staged: DataFrame,
    zone: str,
    hours: tuple[int, int] = marts.MORNING_HOURS,
    ratio: float = marts.DOMINANCE_RATIO,
) -> DataFrame:
    """Morning sources and sinks by the clocks of ``zone``, daylight saving included."""
    clock = F.from_utc_timestamp("reported_at", zone)
    mornings = (
        staged.filter("free_bikes IS NOT NULL")
        .filter(utc_hour(clock).between(*hours))
        .withColumn("morning", utc_date(clock))
    )
    return (
        marts.with_bike_changes(
            Timeline.of(mornings, [*STATION_KEY, "morning"]), COUNT_ORDER
        )
        .filter("prev_free_bikes IS NOT NULL")
        .groupBy(*STATION_KEY)
        .agg(F.count_distinct("morning").alias("mornings"), *marts.morning_total_aggs())
        .withColumn("flow_category", marts.flow_category(ratio))
    )


def anomaly_backtest(
    staged: DataFrame, threshold: float = marts.ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every reading against the same hour of all earlier days, and count the alerts.

    Readings are first tallied per station, hour, date and count, so the window runs over a few
    rows a day however often a station reports. The running sums are exact, which makes the
    deviation of a constant history exactly 0.
    """
    counted = Timeline.of(staged.filter("free_bikes IS NOT NULL"), STATION_KEY)
    return counted.apply(lambda readings: _daily_alerts(readings, threshold)).rows()


def _daily_alerts(readings: DataFrame, threshold: float) -> DataFrame:
    tallies = (
        readings.groupBy(
            *STATION_KEY,
            utc_hour("reported_at").alias("hour"),
            utc_date("reported_at").alias("date"),
            "free_bikes",
        )
        .agg(F.count("*").alias("readings"))
        .withColumn("bikes", F.expr("CAST(free_bikes * readings AS DECIMAL(18, 0))"))
    )
    earlier = """OVER (PARTITION BY city, station_id, hour ORDER BY date
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    scored = (
        tallies.selectExpr(
            "*",
            f"sum(readings) {earlier} AS n",
            f"sum(bikes) {earlier} AS total",
            f"sum(bikes * free_bikes) {earlier} AS squares",
        )
        .filter("n >= 2")
        .selectExpr(
            "*",
            "CAST(total AS DOUBLE) / n AS mean",
            "sqrt(CAST(n * squares - total * total AS DOUBLE) / n / (n - 1)) AS deviation",
        )
        .withColumn("z_score", z_score("free_bikes", "mean", "deviation"))
    )
    flagged = F.when(is_outlier("z_score", threshold), F.col("readings")).otherwise(0)
    return scored.groupBy(*STATION_KEY, "date").agg(
        F.sum("readings").alias("scored"),
        F.sum(flagged).alias("flagged"),
        F.max("z_score").alias("max_z_score"),
    )


def city_countries(catalog: DataFrame) -> DataFrame:
    """Each city's country according to its most recent catalogue entry."""
    entries = catalog.selectExpr(
        "city", "fetched_at", "catalog_id", "-position AS early", "country"
    )
    latest = greatest_per_key(entries, ["city"], ["fetched_at", "catalog_id", "early"])
    return latest.select("city", "country")


def country_rollup(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Availability per city and day, per city, per country and overall.

    Stations are counted distinctly only within a city. Above that they add up, so the upper
    levels are sums of city rows instead of further passes over the readings.
    """
    sums = [
        F.sum(name).alias(name) for name in ("readings", "bikes", "counted", "empty")
    ]
    by_city = (
        staged.groupBy(*STATION_KEY, utc_date("reported_at").alias("date"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("sum(free_bikes) AS bikes"),
            F.expr("count(free_bikes) AS counted"),
            F.expr("count_if(free_bikes = 0) AS empty"),
        )
        .groupingSets([["city", "date"], ["city"]], "city", "date")
        .agg(F.count_distinct("station_id").alias("stations"), *sums)
        .join(city_countries(catalog), "city", "left")
        .fillna(UNKNOWN_COUNTRY, ["country"])
    )
    levels = F.expr(
        "explode(IF(date IS NULL, array('city', 'country', 'all'), array('day')))"
    )
    return (
        by_city.withColumn("level", levels)
        .groupBy(
            "level",
            F.expr("IF(level = 'all', NULL, country) AS country"),
            F.expr("IF(level IN ('day', 'city'), city, NULL) AS city"),
            "date",
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("stations").alias("stations"),
            F.expr("try_divide(sum(bikes), sum(counted)) AS avg_free_bikes"),
            percent(F.sum("empty"), F.sum("readings")).alias("percent_empty"),
        )
    )
