"""Lake maintenance jobs: resume an existing lake, and offload old rows from the store into it."""

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import utc_midnight, utc_date
from spokehouse.operators.changes import format_timestamp_columns
from spokehouse.operators.rows import join_lookup
from spokehouse.operators.staging import parse_timestamps
from spokehouse.plans import staging
from spokehouse.schemas import STORE_SCHEMA, TIMESTAMP_COLUMNS
from spokehouse.session import checkpoint_reliably, workspace
from spokehouse.sources.lake import (
    append_batch,
    publish_pending_batches,
    to_partition_folder,
    read_lake,
)
from spokehouse.sources.stores import ParquetStore
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming import capture
from spokehouse.streaming.runner import run_available_now

_BACKFILL_PREFIX = "backfill-"


def resume_existing_lake(
    unwrapped_messages: DataFrame, lake_path: str, checkpoint: str, warehouse: Warehouse
) -> None:
    """Resume archiving unwrapped messages to an existing lake, then rebuild staging from old and new rows."""
    run_available_now(
        capture.archive_unwrapped(unwrapped_messages, lake_path), checkpoint
    )
    staging.rebuild(read_lake(warehouse.spark, lake_path), warehouse)


def offload(
    store: ParquetStore,
    lake_path: str,
    today: dt.date,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Delete store rows reported before ``cutoff`` (default: the start of today) once they are in the lake.

    Expired rows with no exact match in the lake are first backfilled into today's partition. Returns
    ``removed`` and ``backfilled`` row counts per ``city`` and ``date``. The store cannot deduplicate
    against deleted keys, so choose a cutoff older than the readings that stalled stations still repeat.
    """
    spark = store.spark
    publish_pending_batches(spark, lake_path, _BACKFILL_PREFIX)
    is_expired = F.col("reported_at") < (
        F.lit(cutoff) if cutoff else utc_midnight(today)
    )
    days = store.days_of(store.read().filter(is_expired))
    stored = store.read(days)
    archived = parse_timestamps(read_lake(spark, lake_path), TIMESTAMP_COLUMNS).filter(
        utc_date("reported_at").cast("string").isin(days)
    )
    with workspace(spark) as materialize:
        missing = materialize(
            join_lookup(
                stored.filter(is_expired), archived, STORE_SCHEMA.names, "left_anti"
            )
        )
        if days:
            backfill = format_timestamp_columns(missing).select(
                "*", to_partition_folder(utc_midnight(today))
            )
            append_batch(backfill, lake_path, f"{_BACKFILL_PREFIX}{uuid.uuid4().hex}")
            store.replace(stored.filter(~is_expired), days)
        return checkpoint_reliably(
            daily_counts(removed=stored.filter(is_expired), backfilled=missing)
        )


def daily_counts(**tables: DataFrame) -> DataFrame:
    """Count readings per city and date, with one count column for each of ``tables``."""
    tagged_dfs = [
        df.select(
            "city", utc_date("reported_at").alias("date"), F.lit(name).alias("table")
        )
        for name, df in tables.items()
    ]
    count_exprs = (F.count_if(F.col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy("city", "date").agg(*count_exprs)
