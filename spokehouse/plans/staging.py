"""Four strategies for loading the staging table from the lake.

Each is a single atomic write, so retrying an interrupted load neither loses nor duplicates
rows. They differ in how they handle late-arriving, corrected and redelivered rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators import staging
from spokehouse.schemas import READING_KEY
from spokehouse.session import run_concurrently
from spokehouse.sources.lake import (
    FIRST_FOLDER,
    LAST_FOLDER,
    list_lake_files,
    read_lake,
    read_lake_files,
)
from spokehouse.sources.merging import insert_if_absent
from spokehouse.sources.warehouse import Warehouse


def rebuild(lake: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite staging with the full lake in a few large files, and quarantine unparseable rows."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.staging.replace(staging.stage(lake)),
        lambda: warehouse.set_aside.replace(
            staging.get_unparseable_rows(lake).hint("rebalance")
        ),
    )


def load_newer(lake: DataFrame, warehouse: Warehouse) -> None:
    """Append rows newer than the staging high-water mark.

    This reads only the latest staged day, but it skips late-arriving rows, even for new stations;
    ``audits.late_row_audit`` counts them.
    """
    table = warehouse.staging
    high_water_mark = staging.get_high_water_mark(table.read(table.days()[-1:]))
    table.append(
        staging.filter_after_high_water_mark(staging.stage(lake), high_water_mark)
    )


def load_absent(lake: DataFrame, warehouse: Warehouse) -> None:
    """Append readings not yet staged, however late, deduplicating by key to keep the earliest poll."""
    insert_if_absent(
        warehouse.staging, staging.stage(lake), READING_KEY, ["ingestion_timestamp"]
    )


def merge(
    lake: DataFrame, warehouse: Warehouse, key: Sequence[str] = staging.MERGE_KEY
) -> None:
    """Upsert lake rows into staging by ``key``, rewriting only the affected days."""
    table = warehouse.staging
    incoming = staging.stage(lake)
    days = table.days_of(incoming)
    staged = table.read(days)
    table.replace(
        staging.upsert(staged, incoming, key),
        days,
        gather=table.is_scattered(incoming.unionByName(staged)),
    )


LOAD_STRATEGIES = {
    "newer": load_newer,
    "absent": load_absent,
    "merge": merge,
    "rebuild": rebuild,
}
# Reprocessing a file is a no-op for these strategies: the high-water mark only increases, and keys stay staged.
_FILE_TRACKING_STRATEGIES = ("newer", "absent")


def load_from_lake(
    lake: str,
    warehouse: Warehouse,
    strategy: str = "newer",
    since: str = FIRST_FOLDER,
    through: str = LAST_FOLDER,
) -> None:
    """Run one of the ``LOAD_STRATEGIES`` on a range of the lake's partition folders.

    ``newer`` and ``absent`` read only files they haven't processed yet, from any folder in the range.
    """
    spark = warehouse.spark
    if strategy not in _FILE_TRACKING_STRATEGIES:
        LOAD_STRATEGIES[strategy](
            read_lake(spark, lake).filter(F.col("folder").between(since, through)),
            warehouse,
        )
        return
    with warehouse.consumed_by(strategy).new_among(
        list_lake_files(spark, lake, since, through)
    ) as new_files:
        if new_files:
            LOAD_STRATEGIES[strategy](read_lake_files(spark, new_files), warehouse)
