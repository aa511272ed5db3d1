"""Tests for staging loads, the incremental velocity mart and publishing."""

import datetime as dt
import itertools
import os
import uuid
from pathlib import Path

import pytest

from spokehouse.operators.marts import station_velocity
from spokehouse.plans import marts, staging
from spokehouse.schemas import (
    LAKE_SCHEMA,
    LAKE_FILE_SCHEMA,
    PAYLOADS_SCHEMA,
    STAGING_SCHEMA,
)
from spokehouse.sources.serving import ServingSchema
from spokehouse.sources.table import Table
from spokehouse.sources.warehouse import Warehouse
from tests.builders import (
    body,
    make_df,
    lake_row,
    append_parquet_file,
    payload,
    reading,
    station,
)
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.stops import stop_at_commit


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def serving(spark, tmp_path):
    return ServingSchema(
        spark, f"dashboards_{uuid.uuid4().hex}", str(tmp_path / "serving")
    )


@pytest.mark.parametrize(
    "load, expected",
    [
        ("newer", [("A", 1), ("new", 4), ("new", 4)]),
        ("absent", [("A", 1), ("late", 3), ("new", 4)]),
        ("merge", [("A", 2), ("late", 3), ("new", 4), ("new", 4)]),
        ("rebuild", [("A", 2), ("late", 3), ("new", 4), ("new", 4)]),
    ],
)
def test_load_strategies_handle_late_updated_and_duplicate_rows(
    spark, warehouse, load, expected
):
    warehouse.staging.append(
        make_df(spark, STAGING_SCHEMA, [reading("A", "2025-04-01 08:00", 1)])
    )
    new_row = lake_row("new", "2025-04-02T08:00:00Z", 4)
    rows = [
        lake_row("A", free_bikes=2),
        lake_row("late", "2025-03-01T08:00:00Z", 3),
        new_row,
        new_row,
    ]
    lake_df = make_df(spark, LAKE_SCHEMA, [*rows, lake_row("unreadable", "infinity")])
    with stop_at_commit("/staged_readings/manifests"):
        staging.LOAD_STRATEGIES[load](lake_df, warehouse)
    for _ in range(2):
        staging.LOAD_STRATEGIES[load](lake_df, warehouse)
        assert (
            to_sorted_tuples(warehouse.staging.read(), "station_id", "free_bikes")
            == expected
        )
    if load == "rebuild":
        assert to_sorted_tuples(
            warehouse.set_aside.read(), "station_id", "reported_at"
        ) == [("unreadable", "infinity")]


def _corrupt_files(directory: Path) -> None:
    """Overwrite Parquet files with invalid data so that rereading any of them fails the test."""
    for file in directory.rglob("*.parquet"):
        file.write_text("not Parquet")


@pytest.mark.parametrize("load", ["newer", "absent"])
def test_incremental_load_reads_only_new_files_in_any_partition(
    spark, tmp_path, warehouse, load
):
    lake_dir = tmp_path / "a lake"
    append_parquet_file(lake_dir / "2025/04/02", LAKE_FILE_SCHEMA, [lake_row("first")])
    with stop_at_commit("/consumed/"):
        staging.load_from_lake(str(lake_dir), warehouse, load)
    staging.load_from_lake(str(lake_dir), warehouse, load)
    _corrupt_files(lake_dir)
    append_parquet_file(
        lake_dir / "2025/03/01",
        LAKE_FILE_SCHEMA,
        [lake_row("in an old folder", "2025-04-02T08:00:00Z")],
    )
    (lake_dir / "2025/03/01/0.parquet").rename(
        lake_dir / "2025/03/01/topic+0+[1] 100%.parquet"
    )
    for _ in range(2):
        staging.load_from_lake(str(lake_dir), warehouse, load)
    assert to_sorted_tuples(warehouse.staging.read(), "station_id") == [
        ("first",),
        ("in an old folder",),
    ]


def test_load_newer_loads_all_rows_when_staging_is_empty(spark, warehouse):
    for rows in ([], [lake_row()]):
        staging.load_newer(make_df(spark, LAKE_SCHEMA, rows), warehouse)
    assert warehouse.staging.read().count() == 1


def test_late_reading_updates_later_partition_without_rewriting_earlier_ones(
    spark, tmp_path
):
    existing_rows = [
        reading(station_id, f"2025-04-0{day} 0{hour}:00", day)
        for station_id, day, hour in itertools.product("AB", (1, 2, 9), (7, 8))
    ]
    late_rows = [
        reading("A", "2025-04-05", 0),
        reading("C", "2025-04-06"),
        reading("C", "2025-04-06"),
    ]
    staged_df = make_df(spark, STAGING_SCHEMA, existing_rows)
    incoming_df = make_df(
        spark, STAGING_SCHEMA, [*late_rows, existing_rows[0] | {"free_bikes": 9}]
    )
    velocity_table = Table(spark, str(tmp_path), dated_by="date")
    velocity_table.replace(station_velocity(staged_df))
    unaffected_files = velocity_table.read(["2025-04-01", "2025-04-02"]).inputFiles()
    for _ in range(2):
        marts.update_velocity(velocity_table, staged_df, incoming_df)
        assert_same_rows(
            velocity_table.read(),
            station_velocity(make_df(spark, STAGING_SCHEMA, existing_rows + late_rows)),
        )
    assert set(unaffected_files) <= set(velocity_table.read().inputFiles())


def test_publish_replaces_only_views_and_tables_with_matching_names(
    spark, warehouse, serving
):
    warehouse.staging.append(make_df(spark, STAGING_SCHEMA, [reading()]))
    warehouse.save("was_view", spark.range(2))
    warehouse.save("was_table", spark.range(0))
    serving.create_if_missing()
    spark.sql(f"CREATE VIEW {serving.name}.was_view AS SELECT 'old' AS text")
    for name in (
        f"{serving.name}.was_table",
        f"{serving.name}.unrelated",
        "default.was_table",
    ):
        spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT 'old' AS text")
    for _ in range(2):
        assert marts.publish(warehouse, serving) == ["was_table", "was_view"]
    table_names = [table.name for table in spark.catalog.listTables(serving.name)]
    rows_by_table = {name: to_sorted_tuples(serving.read(name)) for name in table_names}
    assert rows_by_table == {
        "was_view": [(0,), (1,)],
        "was_table": [],
        "unrelated": [("old",)],
    }
    assert not spark.catalog.tableExists("default.was_table")
    (superseded_dir,) = serving.superseded_folders("was_view")
    assert not any(
        superseded_dir.rsplit("/", 1)[1] in file
        for file in serving.read("was_view").inputFiles()
    )


def test_publish_supports_relative_paths_with_spaces(spark, tmp_path):
    root = os.path.relpath(tmp_path / "a folder")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    serving = ServingSchema(spark, "relative", f"{root}/serving")
    warehouse.save("numbers", spark.range(2))
    marts.publish(warehouse, serving)
    assert to_sorted_tuples(serving.read("numbers")) == [(0,), (1,)]
