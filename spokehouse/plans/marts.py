"""Build the ten warehouse marts, update velocity incrementally, and publish to dashboards."""

import datetime as dt
from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import DAY, period_start
from spokehouse.operators import marts
from spokehouse.operators.rows import join_lookup, latest_per_key
from spokehouse.plans import staging
from spokehouse.schemas import READING_KEY
from spokehouse.session import run_concurrently, workspace
from spokehouse.sources.lake import FIRST_FOLDER
from spokehouse.sources.serving import ServingSchema
from spokehouse.sources.table import Table
from spokehouse.sources.warehouse import STAGING_TABLE, Warehouse

# For each mart, the column whose sum serves as its control total.
CONTROL_COLUMNS = {
    "daily_city_metrics": "total_stations",
    "city_hourly_trends": "avg_free_bikes",
    "station_health_latest": "free_bikes",
    "station_velocity": "total_velocity",
    "commuter_flow": "total_morning_rentals",
    "station_personas": "avg_weekday_activity",
    "rebalancing_needs": "empty_snapshots",
    "fleet_size_daily": "total_city_fleet_capacity",
    "neighborhood_density": "current_capacity",
    "station_anomalies": "z_score",
}


def build_marts(
    warehouse: Warehouse, today: dt.date, key: Sequence[str] = marts.STATION_ID_KEY
) -> None:
    """Rebuild all ten marts from staging, running independent ones concurrently.

    Personas read the saved velocity mart, and density and anomalies read the saved health mart,
    so the two expensive passes over staging each run only once.
    """
    table, save = warehouse.staging, warehouse.save
    staged = table.read()
    last_week = table.read(
        table.days(since=str(today - dt.timedelta(marts.RECENT_DAYS)))
    )

    def build_velocity_marts() -> None:
        velocity = save("station_velocity", marts.station_velocity(staged, key))
        save("station_personas", marts.station_personas(velocity))

    def build_health_marts() -> None:
        latest = save("station_health_latest", marts.station_health_latest(staged, key))
        save("station_anomalies", marts.station_anomalies(staged, latest, today, key))
        save("neighborhood_density", marts.neighborhood_density(latest))

    run_concurrently(
        warehouse.spark,
        build_velocity_marts,
        build_health_marts,
        lambda: save("commuter_flow", marts.commuter_flow(staged, key)),
        lambda: save(
            "daily_city_metrics",
            marts.sort_by_date_desc(marts.daily_city_metrics(staged)),
        ),
        lambda: save(
            "fleet_size_daily", marts.sort_by_date_desc(marts.fleet_size_daily(staged))
        ),
        lambda: save("city_hourly_trends", marts.city_hourly_trends(staged)),
        lambda: save("rebalancing_needs", marts.rebalancing_needs(last_week, today)),
    )


def refresh(
    lake: str,
    warehouse: Warehouse,
    today: dt.date,
    load: str = "newer",
    key: Sequence[str] = marts.STATION_ID_KEY,
    since_folder: str = FIRST_FOLDER,
) -> None:
    """Load staging from the lake, then rebuild the marts."""
    staging.load_from_lake(lake, warehouse, load, since_folder)
    build_marts(warehouse, today, key)


def publish(
    warehouse: Warehouse,
    serving: ServingSchema,
    exclude: Collection[str] = (STAGING_TABLE,),
) -> list[str]:
    """Copy warehouse tables to the serving schema and return their names. Excludes staging by default."""
    table_names = [name for name in warehouse.table_names() if name not in exclude]
    serving.create_if_missing()
    copy_tasks = [
        partial(serving.replace, name, warehouse.read(name)) for name in table_names
    ]
    run_concurrently(warehouse.spark, *copy_tasks)
    return table_names


def control_totals(source: Warehouse | ServingSchema) -> DataFrame:
    """Return each mart's row count and control total, for reconciling runs or copies."""
    totals = [
        source.read(mart).selectExpr(
            f"'{mart}' AS mart",
            "count(*) AS row_count",
            f"CAST(coalesce(sum({column}), 0) AS DOUBLE) AS total",
        )
        for mart, column in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.union, totals)


def update_velocity(
    velocity: Table,
    staged: DataFrame,
    incoming: DataFrame,
    key: Sequence[str] = marts.STATION_ID_KEY,
) -> None:
    """Incrementally apply ``incoming`` readings to a velocity mart built from ``staged``.

    ``velocity`` is partitioned by ``date``. Only stations with unstaged readings are recomputed,
    starting from the day of the earliest one. Each station's last reading before that day is
    included to seed the lag. Days before the earliest change are not rewritten.

    Stage the new readings afterwards; until then, the update is idempotent.
    """
    days = velocity.days_of(incoming.select(F.col("reported_at").alias("date")))
    if not days:
        return
    recent = staged.filter(
        F.col("reported_at") >= F.lit(f"{days[0]}T00:00:00Z").cast("timestamp")
    )
    with workspace(velocity.spark) as materialize:
        unstaged = materialize(
            join_lookup(
                incoming,
                recent.select(*READING_KEY).distinct(),
                READING_KEY,
                "left_anti",
            )
        )
        changed_keys = materialize(
            unstaged.groupBy(*key).agg(
                period_start(F.min("reported_at"), DAY).alias("since")
            )
        )
        changed_days = velocity.days_of(
            changed_keys.select(F.col("since").alias("date"))
        )
        if not changed_days:
            return
        prior_readings = join_lookup(staged, changed_keys, key).filter(
            "reported_at < since"
        )
        affected = materialize(
            join_lookup(recent.unionByName(unstaged), changed_keys, key)
            .filter("reported_at >= since")
            .unionByName(latest_per_key(prior_readings, key, marts.READING_ORDER))
        )
        days_to_rewrite = velocity.days(since=changed_days[0])
        existing = join_lookup(
            velocity.read(days_to_rewrite), changed_keys, key, "left"
        )
        unaffected = existing.filter("since IS NULL OR date < since").drop("since")
        velocity.replace(
            marts.station_velocity(affected, key).unionByName(unaffected),
            days_to_rewrite,
        )
