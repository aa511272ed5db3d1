"""Warehouse jobs that load the lake into staging, build the marts and publish to the serving schema."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import audits
from spokehouse.operators.marts import station_velocity
from spokehouse.operators.staging import stage, parse_timestamps
from spokehouse.plans import end_to_end, marts, staging
from spokehouse.plans.lake import daily_counts, offload
from spokehouse.queries.inputs import (
    STAGING_DAY,
    create_seeded_store,
    create_empty_warehouse,
    create_temp_lake,
    staged,
    create_staged_warehouse,
)
from spokehouse.session import run_concurrently, create_temp_dir
from spokehouse.sources.dataset import load
from spokehouse.sources.lake import read_lake
from spokehouse.sources.serving import ServingSchema
from spokehouse.sources.table import Table, unsorted_writes
from spokehouse.sources.warehouse import Warehouse

# The latest dates covered by the exported lake and the exported feed responses.
LAKE_DAY = dt.date(2025, 4, 3)
FEED_DAY = dt.date(2025, 4, 7)


def _create_lake_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[str, Warehouse]:
    # Apply the setting around both copies so the first to finish can't reset it while the other is running.
    with unsorted_writes(spark):
        lake_path, warehouse = run_concurrently(
            spark,
            lambda: create_temp_lake(spark, data_dir),
            lambda: create_staged_warehouse(spark, data_dir),
        )
    return lake_path, warehouse


def _create_temp_serving_schema(spark: SparkSession) -> ServingSchema:
    """Create a serving layer with unique schema names, so existing session tables are unaffected."""
    schema_name = f"serving_{uuid.uuid4().hex[:12]}"
    return ServingSchema(
        spark, schema_name, create_temp_dir(spark, "serving"), f"{schema_name}_default"
    )


def lake_scan(
    spark: SparkSession, data_dir: str, plain_names: bool = True
) -> DataFrame:
    """Scan the lake's daily partitions and report the reading dates each one contains."""
    return audits.lake_inventory(
        read_lake(spark, create_temp_lake(spark, data_dir, plain_names))
    )


def store_offload(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = LAKE_DAY,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Offload old rows from a copy of the store to the lake and return row counts for each stored date."""
    lake_path, store = run_concurrently(
        spark,
        lambda: create_temp_lake(spark, data_dir),
        lambda: create_seeded_store(spark, data_dir),
    )
    offload_counts = offload(store, lake_path, today, cutoff)
    final_counts = daily_counts(
        in_store=store.read(), in_lake=parse_timestamps(read_lake(spark, lake_path))
    )
    return (
        offload_counts.join(final_counts, ["city", "date"], "full")
        .fillna(0)
        .filter("removed + in_store > 0")
    )


def stage_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert lake rows to the ten-column staging schema, with parsed timestamps."""
    return stage(load(spark, data_dir, "lake_rows"))


def stage_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the whole lake into a new staging table and return its contents."""
    warehouse = create_empty_warehouse(spark)
    staging.load_from_lake(create_temp_lake(spark, data_dir), warehouse, "rebuild")
    return warehouse.staging.read()


def stage_incremental(
    spark: SparkSession, data_dir: str, first_load_through: str = "2025/04/01"
) -> DataFrame:
    """Run two high-water-mark loads into a copy of staging: the earlier partitions, then the whole lake."""
    lake_path, warehouse = _create_lake_and_warehouse(spark, data_dir)
    staging.load_from_lake(lake_path, warehouse, through=first_load_through)
    staging.load_from_lake(lake_path, warehouse)
    return warehouse.staging.read()


def stage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lake rows into a copy of staging by key, to include late-arriving and corrected rows."""
    warehouse = create_staged_warehouse(spark, data_dir)
    staging.merge(load(spark, data_dir, "lake_rows"), warehouse)
    return warehouse.staging.read()


def velocity_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the velocity mart, update it with the lake's new and late-arriving readings, and return it."""
    readings = staged(spark, data_dir)
    velocity_table = Table(spark, create_temp_dir(spark, "velocity"), dated_by="date")
    velocity_table.replace(station_velocity(readings))
    marts.update_velocity(
        velocity_table, readings, stage(load(spark, data_dir, "lake_rows"))
    )
    return velocity_table.read()


def marts_build(
    spark: SparkSession, data_dir: str, today: dt.date = STAGING_DAY
) -> DataFrame:
    """Build all ten marts from staging and return their control totals."""
    warehouse = create_staged_warehouse(spark, data_dir)
    marts.build_marts(warehouse, today)
    return marts.control_totals(warehouse)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, today: dt.date = LAKE_DAY
) -> DataFrame:
    """Load the lake into a copy of staging, rebuild the marts, and return their control totals."""
    lake_path, warehouse = _create_lake_and_warehouse(spark, data_dir)
    marts.refresh(lake_path, warehouse, today)
    return marts.control_totals(warehouse)


def marts_publish(
    spark: SparkSession, data_dir: str, today: dt.date = STAGING_DAY
) -> DataFrame:
    """Build and publish the marts, and return the control totals of the serving tables."""
    warehouse = create_staged_warehouse(spark, data_dir)
    serving = _create_temp_serving_schema(spark)
    marts.build_marts(warehouse, today)
    marts.publish(warehouse, serving)
    return marts.control_totals(serving)


def feed_to_marts(
    spark: SparkSession, data_dir: str, today: dt.date = FEED_DAY
) -> DataFrame:
    """Run the end-to-end pipeline on the feed responses and return the published marts' control totals."""
    payloads_path = f"{data_dir}/feed_payloads.parquet"
    serving = _create_temp_serving_schema(spark)
    end_to_end.feed_to_marts(
        payloads_path, create_temp_dir(spark, "system"), serving, today
    )
    return marts.control_totals(serving)
