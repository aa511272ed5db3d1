"""Live station and city views that stay exact with late or duplicate readings.

Spark's windowed aggregations and deduplication bound their state with a watermark and drop late
data. These feeds can be days late, so each view stores its state in time-partitioned tables. A
micro-batch reads only the hours it can affect and writes only the rows it changes.
``follow`` returns a view's streaming job and ``read`` returns its current result.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.functions.measures import positive_difference, station_status
from spokehouse.functions.times import (
    HOUR,
    MINUTE,
    period,
    period_start,
    add_seconds,
    utc_date,
)
from spokehouse.operators import changes, marts
from spokehouse.operators.rows import greatest_per_key, join_lookup
from spokehouse.operators.staging import stage, parse_timestamps
from spokehouse.operators.timeline import Timeline
from spokehouse.schemas import (
    COUNT_COLUMNS,
    COORDINATE_COLUMNS,
    READING_KEY,
    STATION_KEY,
)
from spokehouse.session import workspace
from spokehouse.sources.merging import (
    RevisionedTable,
    UpsertTable,
    insert_if_absent,
    find_new_rows,
)
from spokehouse.sources.table import Table
from spokehouse.streaming.runner import for_each_batch

_READING_KEY_SCHEMA = "city string, station_id string, reported_at timestamp"


def _select_bike_counts(lake: DataFrame) -> DataFrame:
    return parse_timestamps(lake.filter("free_bikes IS NOT NULL")).select(
        *READING_KEY, "free_bikes"
    )


class HealthBoard:
    """The latest state of each station. Late-arriving rows never overwrite newer state."""

    _ORDER = (
        "last_updated",
        "ingestion_timestamp",
        *COUNT_COLUMNS,
        "name",
        *COORDINATE_COLUMNS,
    )
    _BOARD = """city string, station_id string, name string, latitude double, longitude double,
                free_bikes int, empty_slots int, slots int, last_updated timestamp, status string,
                ingestion_timestamp timestamp"""

    def __init__(self, spark: SparkSession, root: str):
        self._board = Table(spark, root, self._BOARD)

    def follow(self, lake: DataFrame) -> DataStreamWriter:
        states = stage(lake).withColumns(
            {"last_updated": F.col("reported_at"), "status": station_status()}
        )
        return states.select(*self._board.schema.names).writeStream.foreachBatch(
            self._apply
        )

    def read(self) -> DataFrame:
        return self._board.read().drop("ingestion_timestamp")

    def _apply(self, states: DataFrame, _: int) -> None:
        all_states = states.unionByName(self._board.read())
        self._board.replace(greatest_per_key(all_states, STATION_KEY, self._ORDER))


class CityWindows:
    """Availability per city in one-hour windows sliding every 30 minutes, using each reading's first message."""

    _SLIDE = HOUR // 2
    _WINDOW = ("city", "window_start")
    _FIRSTS = f"{_READING_KEY_SCHEMA}, free_bikes int, msg_offset bigint"
    _TOTALS = """city string, window_start timestamp, readings bigint, empty_readings bigint,
                 avg_free_bikes double"""

    def __init__(self, spark: SparkSession, root: str):
        self._firsts = UpsertTable(
            spark,
            f"{root}/readings",
            self._FIRSTS,
            "reported_at",
            READING_KEY,
            ["msg_offset"],
            least=True,
        )
        self._totals = RevisionedTable(
            spark, f"{root}/totals", self._TOTALS, "window_start", self._WINDOW
        )

    def follow(self, messages: DataFrame) -> DataStreamWriter:
        inserts = changes.station_changes(messages).filter("op IN ('r', 'c')")
        readings = inserts.withColumn("reported_at", F.col("instant"))
        return for_each_batch(
            readings.select(*self._firsts.table.schema.names), self._apply
        )

    def read(self) -> DataFrame:
        return self._totals.read().drop("revision")

    def _in_windows(self, readings: DataFrame) -> DataFrame:
        latest_start = period_start("reported_at", self._SLIDE)
        window_starts = F.array(add_seconds(latest_start, -self._SLIDE), latest_start)
        return readings.withColumn("window_start", F.explode(window_starts))

    def _apply(self, readings: DataFrame, _: int) -> None:
        self._firsts.offer(readings)
        affected_windows = self._in_windows(readings).select(*self._WINDOW).distinct()
        slide_starts = F.explode(
            F.array("window_start", add_seconds("window_start", self._SLIDE))
        )
        candidates = self._in_windows(
            self._firsts.around(
                affected_windows.select(slide_starts.alias("reported_at"))
            )
        )
        totals = (
            join_lookup(candidates, affected_windows, self._WINDOW, "left_semi")
            .groupBy(*self._WINDOW)
            .agg(
                F.expr("count(*) AS readings"),
                F.expr("count_if(free_bikes = 0) AS empty_readings"),
                F.expr("avg(free_bikes) AS avg_free_bikes"),
            )
        )
        self._totals.revise(totals, affected_windows)


class RunningVelocity:
    """Daily rentals and returns per station, corrected when a reading arrives out of order.

    State is one row per station and three-hour period, holding the period's totals and its first
    and last bike counts. A reading updates only its own period's row; deltas between consecutive
    periods are added at read time.
    """

    _PERIOD = 3 * HOUR
    _STATION_PERIOD = (*STATION_KEY, "period_start")
    _TOTALS = """city string, station_id string, period_start timestamp, instants bigint, first_count int,
                 last_count int, rentals bigint, returns bigint"""

    def __init__(self, spark: SparkSession, root: str):
        counts_schema = f"{_READING_KEY_SCHEMA}, free_bikes int"
        self._counts = UpsertTable(
            spark,
            f"{root}/counts",
            counts_schema,
            "reported_at",
            READING_KEY,
            ["free_bikes"],
        )
        self._totals = RevisionedTable(
            spark, f"{root}/totals", self._TOTALS, "period_start", self._STATION_PERIOD
        )

    def follow(self, lake: DataFrame) -> DataStreamWriter:
        return for_each_batch(_select_bike_counts(lake), self._apply)

    def read(self) -> DataFrame:
        previous_count = F.lag("last_count").over(
            Window.partitionBy(*STATION_KEY).orderBy("period_start")
        )
        return (
            self._totals.read()
            .withColumn("carried", previous_count)
            .filter("instants > 1 OR carried IS NOT NULL")
            .groupBy(*STATION_KEY, utc_date("period_start").alias("date"))
            .agg(
                F.sum(
                    F.col("rentals") + positive_difference("carried", "first_count")
                ).alias("rentals"),
                F.sum(
                    F.col("returns") + positive_difference("first_count", "carried")
                ).alias("returns"),
            )
        )

    def _apply(self, counts: DataFrame, _: int) -> None:
        self._counts.offer(counts)
        start_col = period_start("reported_at", self._PERIOD).alias("period_start")
        key_cols = self._STATION_PERIOD
        affected_periods = counts.select(*STATION_KEY, start_col).distinct()
        affected_counts = join_lookup(
            self._counts.around(counts, self._PERIOD).select("*", start_col),
            affected_periods,
            key_cols,
            "left_semi",
        )
        with workspace(counts.sparkSession) as materialize:
            deltas = marts.with_bike_changes(
                Timeline.of(materialize(affected_counts), key_cols, materialize),
                ["reported_at"],
            )
            totals = deltas.groupBy(*key_cols).agg(
                F.count("*").alias("instants"),
                F.min_by("free_bikes", "reported_at").alias("first_count"),
                F.max_by("free_bikes", "reported_at").alias("last_count"),
                F.sum("rentals").alias("rentals"),
                F.sum("returns").alias("returns"),
            )
            self._totals.revise(totals, affected_periods)


class AnomalyAlerts:
    """One alert for each incoming reading that is anomalous for its station and hour."""

    _ALERTS = (
        f"{_READING_KEY_SCHEMA}, free_bikes int, expected_bikes double, z_score double"
    )

    def __init__(
        self, spark: SparkSession, root: str, threshold: float = marts.ANOMALY_THRESHOLD
    ):
        self._baseline = Table(spark, f"{root}/baseline")
        self._alerts = Table(
            spark, f"{root}/alerts", self._ALERTS, dated_by="reported_at"
        )
        self._threshold = threshold

    def learn(self, staged: DataFrame, today: dt.date) -> None:
        """Compute and store baselines from readings before ``today``, unless they already exist."""
        if not self._baseline.exists():
            baseline = marts.hourly_baseline(staged, today, STATION_KEY)
            self._baseline.replace(baseline.filter("stddev_bikes > 0"))

    def follow(self, lake: DataFrame) -> DataStreamWriter:
        baseline = self._baseline.read()
        anomalies = marts.detect_anomalies(
            _select_bike_counts(lake), baseline, STATION_KEY, self._threshold
        )
        return for_each_batch(
            anomalies.withColumnRenamed("avg_bikes", "expected_bikes"), self._apply
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, alerts: DataFrame, _: int) -> None:
        insert_if_absent(self._alerts, alerts, [*READING_KEY, "free_bikes"])


class EmptyIncidents:
    """Each station's zero-bike reports, sessionized into incidents with a gap of ``gap_minutes``.

    When an incident is extended or merged with another, its old row is retracted by a tombstone:
    a revision with zero reports.
    """

    _INCIDENT = (*STATION_KEY, "first_empty", "last_empty")
    _INCIDENTS = """city string, station_id string, first_empty timestamp, last_empty timestamp,
                    reports bigint"""

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 75):
        self._seen = Table(
            spark, f"{root}/reports", _READING_KEY_SCHEMA, dated_by="reported_at"
        )
        self._incidents = RevisionedTable(
            spark, f"{root}/incidents", self._INCIDENTS, "last_empty", self._INCIDENT
        )
        self._gap = gap_minutes * MINUTE

    def follow(self, lake: DataFrame) -> DataStreamWriter:
        reports = parse_timestamps(lake.filter("free_bikes = 0")).select(*READING_KEY)
        return for_each_batch(reports, self._apply)

    def read(self) -> DataFrame:
        return self._incidents.read().filter("reports > 0").drop("revision")

    def _apply(self, reports: DataFrame, batch_id: int) -> None:
        with workspace(reports.sparkSession) as materialize:
            new_reports = materialize(find_new_rows(self._seen, reports))
            days = self._seen.days_of(
                new_reports.withColumn(
                    "reported_at", add_seconds("reported_at", -self._gap)
                )
            )
            if not days:
                return
            # Write incidents first: until the reports are marked as seen, a retry finds the same
            # new reports, and the batch ID check prevents double counting.
            if not self._incidents.table.has_batch(batch_id):
                existing = materialize(self._ending_since(days[0], new_reports))
                merged = materialize(
                    self._united(
                        self._pieces(new_reports).unionByName(existing)
                    ).select(existing.columns)
                )
                tombstones = existing.join(
                    merged, list(self._INCIDENT), "left_anti"
                ).withColumn("reports", F.lit(0))
                self._incidents.put(
                    merged.exceptAll(existing).unionByName(tombstones), batch_id
                )
            self._seen.append(new_reports)

    def _ending_since(self, day: str, reports: DataFrame) -> DataFrame:
        """Return incidents that end on or after ``day`` for the stations in ``reports``."""
        table = self._incidents.table
        revisions = join_lookup(
            table.read(table.days(since=day)),
            reports.select(*STATION_KEY).distinct(),
            STATION_KEY,
            "left_semi",
        )
        return self._incidents.best_of(revisions).filter("reports > 0").drop("revision")

    def _pieces(self, reports: DataFrame) -> DataFrame:
        """Pre-aggregate reports into one interval per station and gap-length period.

        Reports in the same period always belong to the same incident. Aggregating them first bounds
        a station's row count by the time range, regardless of how often it reports.
        """
        return (
            reports.groupBy(
                *STATION_KEY, period("reported_at", self._gap).alias("period")
            )
            .agg(
                F.min("reported_at").alias("first_empty"),
                F.max("reported_at").alias("last_empty"),
                F.count("*").alias("reports"),
            )
            .drop("period")
        )

    def _united(self, intervals: DataFrame) -> DataFrame:
        station_window = Window.partitionBy(*STATION_KEY).orderBy("first_empty")
        max_previous_end = F.max("last_empty").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_incident = F.when(
            F.col("first_empty") < add_seconds(max_previous_end, self._gap), 0
        ).otherwise(1)
        return (
            intervals.withColumn("opens", is_new_incident)
            .withColumn("incident", F.sum("opens").over(station_window))
            .groupBy(*STATION_KEY, "incident")
            .agg(
                F.min("first_empty").alias("first_empty"),
                F.max("last_empty").alias("last_empty"),
                F.sum("reports").alias("reports"),
            )
        )
