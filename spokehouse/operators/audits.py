"""Data quality checks and reconciliation between pipeline stages."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import has_valid_coordinates
from spokehouse.functions.times import (
    HOUR,
    elapsed,
    parse_timestamp,
    period_start,
    utc_date,
)
from spokehouse.operators.changes import new_rows, unwrap_envelope
from spokehouse.operators.marts import with_bike_changes
from spokehouse.operators.rows import join_lookup
from spokehouse.operators.staging import get_high_water_mark, parse_timestamps
from spokehouse.operators.timeline import Timeline
from spokehouse.schemas import (
    COUNT_COLUMNS,
    COORDINATE_COLUMNS,
    READING_KEY,
    STATION_KEY,
    TIMESTAMP_COLUMNS,
)
from spokehouse.session import materialized


def reading_quality(staged: DataFrame) -> DataFrame:
    """Count the staged rows or keys that fail each data quality check, per city and day."""
    row_checks = {
        "null_counts": F.expr(
            "free_bikes IS NULL OR empty_slots IS NULL OR slots IS NULL"
        ),
        "negative_counts": F.least(*COUNT_COLUMNS) < 0,
        "over_capacity": F.expr("CAST(free_bikes AS BIGINT) + empty_slots > slots"),
        "bad_places": ~has_valid_coordinates().eqNullSafe(True)
        | F.expr("latitude = 0 AND longitude = 0"),
        "future_times": F.expr("reported_at > ingestion_timestamp"),
    }
    has_conflict = " OR ".join(
        f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in COUNT_COLUMNS
    )
    key_aggs = (
        F.count("*").alias("readings"),
        F.expr(has_conflict).alias("conflicting"),
        *(F.count_if(name).alias(name) for name in row_checks),
    )
    checked = staged.select(
        *READING_KEY,
        *COUNT_COLUMNS,
        *(check.alias(name) for name, check in row_checks.items()),
    )
    # Keys are nearly unique, so partial aggregation before the shuffle would just buffer the whole scan in memory.
    key_stats = (
        Timeline.of(checked, STATION_KEY)
        .apply(lambda df: df.groupBy(*READING_KEY).agg(*key_aggs))
        .rows()
    )
    return key_stats.groupBy("city", utc_date("reported_at").alias("date")).agg(
        F.expr("sum(readings) AS readings"),
        F.expr("sum(readings - 1) AS repeated_keys"),
        F.expr("count_if(conflicting) AS conflicting_keys"),
        *(F.sum(name).alias(name) for name in row_checks),
    )


def lake_inventory(lake: DataFrame) -> DataFrame:
    """Summarise each lake folder by reading date, grouping unparseable timestamps under a null date."""
    reading_date = utc_date(parse_timestamp("reported_at")).alias("reading_date")
    return lake.groupBy("folder", reading_date).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*STATION_KEY).alias("stations"),
        F.count("extra").alias("with_extra"),
    )


def store_lake_reconcile(stored: DataFrame, lake: DataFrame) -> DataFrame:
    """Reconcile the store with the lake by key to detect rows lost in change data capture.

    The tables are unioned and aggregated instead of joined, so duplicates from redelivery are
    combined before the shuffle.
    """
    compare_columns = [*READING_KEY, "name", *COORDINATE_COLUMNS, *COUNT_COLUMNS]
    combined = stored.selectExpr(*compare_columns, "true AS in_store").unionByName(
        parse_timestamps(lake).selectExpr(*compare_columns, "false AS in_store")
    )
    key_stats = (
        combined.groupBy(compare_columns)
        .agg(
            F.expr("bool_or(in_store) AS stored"),
            F.expr("count_if(NOT in_store) AS copies"),
        )
        .groupBy(*READING_KEY)
        .agg(
            F.expr("bool_or(stored) AS in_store"),
            F.expr("sum(copies) AS lake_rows"),
            F.expr("bool_or(stored AND copies > 0) AS matched"),
        )
    )
    return key_stats.groupBy("city", utc_date("reported_at").alias("date")).agg(
        F.expr("count_if(matched) AS matching"),
        F.expr("count_if(in_store AND lake_rows > 0 AND NOT matched) AS differing"),
        F.expr("count_if(lake_rows = 0) AS store_only"),
        F.expr("count_if(NOT in_store) AS lake_only"),
        F.expr("sum(greatest(lake_rows - 1, 0)) AS surplus_lake_rows"),
    )


def late_row_audit(lake: DataFrame, staged: DataFrame) -> DataFrame:
    """Count rows skipped by the high-water mark and the readings lost as a result, per city and lake folder."""
    high_water_mark = get_high_water_mark(staged)
    is_skipped = (
        F.lit(False)
        if high_water_mark is None
        else F.unix_micros("reported_at") <= high_water_mark
    )
    lake_keys = (
        parse_timestamps(lake)
        .groupBy("folder", *READING_KEY)
        .agg(F.count("*").alias("copies"))
    )
    # Staging spans far more time than the lake's recent folders; only the overlap can match.
    min_lake_micros = (
        parse_timestamps(lake).agg(F.unix_micros(F.min("reported_at"))).first()[0]
    )
    overlap = staged.filter(
        F.col("reported_at") >= F.timestamp_micros(F.lit(min_lake_micros).cast("long"))
    )
    staged_keys = overlap.selectExpr(*READING_KEY, "true AS staged").distinct()
    return (
        lake_keys.join(staged_keys, list(READING_KEY), "left")
        .withColumns({"skipped": is_skipped, "lost": is_skipped & F.isnull("staged")})
        .groupBy("city", "folder")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(IF(skipped, copies, 0)) AS skipped_rows"),
            F.expr("count_if(lost) AS lost_readings"),
            F.expr("min(IF(lost, reported_at, NULL)) AS oldest_lost"),
        )
    )


def station_id_collisions(staged: DataFrame) -> DataFrame:
    """Find station ids shared across cities and measure how keying by id alone distorts the marts."""
    shared_ids = materialized(
        staged.groupBy("station_id")
        .agg(F.count_distinct("city").alias("cities"))
        .filter("cities > 1")
    )
    order_by = ["reported_at", "ingestion_timestamp", "city", "free_bikes"]
    readings = materialized(
        join_lookup(staged.select("station_id", *order_by), shared_ids, ["station_id"])
    )
    report = (
        readings.groupBy("station_id", "cities", "reported_at")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count(DISTINCT city) - 1 AS clashes"),
        )
        .groupBy("station_id", "cities")
        .agg(
            F.sum("readings").alias("readings"), F.sum("clashes").alias("clashing_keys")
        )
    )
    non_null_readings = readings.filter("free_bikes IS NOT NULL")
    for name, key in (
        ("mixed_activity", ["station_id"]),
        ("separate_activity", STATION_KEY),
    ):
        changes = with_bike_changes(Timeline.of(non_null_readings, key), order_by)
        activity = changes.groupBy("station_id").agg(
            F.expr("sum(rentals + returns)").alias(name)
        )
        report = report.join(activity, "station_id", "left").fillna(0, [name])
    return report


def stalled_stations(batches: DataFrame, min_batches: int = 4) -> DataFrame:
    """Find stale readings repeated across polls, which the store's deduplication hides."""
    polls = parse_timestamps(
        batches.dropna(subset=[*STATION_KEY, "ingestion_timestamp"])
    )
    return (
        polls.groupBy(*READING_KEY)
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.min("ingestion_timestamp").alias("first_polled"),
            F.max("ingestion_timestamp").alias("last_polled"),
        )
        .filter(F.col("batches") >= min_batches)
        .withColumn("stale_minutes", elapsed("reported_at", "last_polled"))
    )


def change_stream_health(messages: DataFrame) -> DataFrame:
    """Report message counts by kind, redeliveries and commit-to-send latency, grouped by hour sent.

    A redelivery is a change whose entire value already appeared at a lower offset. Values are
    compared by digest to avoid shuffling the full payload.
    """
    column_by_kind = {
        "row": "new_rows",
        "delete": "deletes",
        "tombstone": "tombstones",
        "other_table": "other_tables",
        "damaged": "damaged",
    }
    events = materialized(
        unwrap_envelope(messages).select(
            "msg_offset",
            "kind",
            period_start("sent_at", HOUR).alias("sent_hour"),
            F.expr("(unix_millis(sent_at) - CAST(ts_ms AS DOUBLE)) / 1000 AS delay"),
            F.expr("IF(op IS NULL, NULL, unhex(md5(msg_value))) AS digest"),
        )
    )
    first_deliveries = (
        events.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min_by("sent_hour", "msg_offset").alias("sent_hour"))
        .groupBy("sent_hour")
        .agg(F.count("*").alias("firsts"))
    )
    hourly_stats = events.groupBy("sent_hour").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(name)
            for kind, name in column_by_kind.items()
        ),
        F.avg("delay").alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )
    return hourly_stats.join(first_deliveries, "sent_hour", "left").selectExpr(
        *hourly_stats.columns, "new_rows + deletes - coalesce(firsts, 0) AS redelivered"
    )


def city_spellings(staged: DataFrame) -> DataFrame:
    """Find city names that the marts treat as distinct due to case, surrounding spaces or Unicode form.

    ``usual_spelling`` is the variant with the most readings.
    """
    spellings = (
        staged.groupBy("city")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("station_id").alias("stations"),
        )
        .withColumn("folded", F.collate(F.trim("city"), "UNICODE_CI"))
    )
    city_window = Window.partitionBy("folded")
    canonical_name = F.first("city").over(
        city_window.orderBy(F.desc("readings"), "city")
    )
    return (
        spellings.withColumns(
            {
                "usual_spelling": canonical_name,
                "spellings": F.count("*").over(city_window),
            }
        )
        .filter("spellings > 1")
        .select("usual_spelling", "city", "readings", "stations")
    )


def clock_offsets(
    staged: DataFrame, tolerance_minutes: float = 30, min_timestamps: int = 3
) -> DataFrame:
    """Find stations whose clock skew relative to ingestion time exceeds ``tolerance_minutes``.

    A slow feed delays only some readings, but clock skew shifts them all, so the minimum delay
    estimates the skew. ``offset_minutes`` is positive if the clock is ahead, which advances the
    high-water mark and makes loads skip other stations' readings. A stalled station also appears to
    be behind, so only stations with at least ``min_timestamps`` distinct timestamps are reported.
    """
    station_aggs = (
        F.count("*").alias("readings"),
        F.count_distinct("reported_at").alias("instants"),
        F.max(elapsed("ingestion_timestamp", "reported_at")).alias("offset_minutes"),
    )
    # Counting distinct timestamps before the shuffle would buffer nearly every scanned row in memory.
    return (
        Timeline.of(staged.select(*STATION_KEY, *TIMESTAMP_COLUMNS), STATION_KEY)
        .apply(lambda df: df.groupBy(*STATION_KEY).agg(*station_aggs))
        .rows()
        .filter(
            (F.abs("offset_minutes") > tolerance_minutes)
            & (F.col("instants") >= min_timestamps)
        )
        .drop("instants")
    )


def data_freshness(
    stored: DataFrame, messages: DataFrame, lake: DataFrame, staged: DataFrame
) -> DataFrame:
    """Report the station count and latest reading and poll times per city and pipeline stage.

    ``minutes_behind`` is the lag behind the city's latest poll in any stage, so the first lagging stage
    is the bottleneck. A stage with no data for the city has 0 stations and null timestamps. Messages
    and lake rows are included only if both their timestamps can be parsed.
    """
    stages = {
        "store": stored,
        "topic": parse_timestamps(new_rows(messages), TIMESTAMP_COLUMNS),
        "lake": parse_timestamps(lake, TIMESTAMP_COLUMNS),
        "staging": staged,
    }
    stage_dfs = (
        df.select(*STATION_KEY, *TIMESTAMP_COLUMNS, F.lit(name).alias("stage"))
        for name, df in stages.items()
    )
    progress = F.struct(
        F.count_distinct("station_id").alias("stations"),
        F.max("reported_at").alias("newest_reading"),
        F.max("ingestion_timestamp").alias("newest_poll"),
    )
    return (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("city", "stage")
        .agg(progress.alias("progress"))
        .groupBy("city")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("stage", "progress"))).alias(
                "stages"
            ),
            F.max("progress.newest_poll").alias("furthest_poll"),
        )
        .withColumn("stage", F.explode(F.lit(list(stages))))
        .withColumn("progress", F.expr("try_element_at(stages, stage)"))
        .select(
            "city",
            "stage",
            "progress.*",
            elapsed("progress.newest_poll", "furthest_poll").alias("minutes_behind"),
        )
        .fillna(0, "stations")
    )
