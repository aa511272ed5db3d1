"""Tests for resuming ingestion into an existing data lake and offloading the store to a lake."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from spokehouse.plans.lake import resume_existing_lake
from spokehouse.schemas import (
    LAKE_SCHEMA,
    LAKE_FILE_SCHEMA,
    MESSAGES_SCHEMA,
    STORE_SCHEMA,
)
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.runner import read_parquet_stream
from tests.builders import (
    make_arrow_table,
    at,
    lake_row,
    append_parquet_file,
    message,
    reading,
)
from tests.comparing import to_sorted_tuples
from tests.stops import stop_at_commit


def make_unwrapped_message(offset: int, row: dict) -> dict:
    payload = {
        "timestamp" if name == "reported_at" else name: value
        for name, value in row.items()
    }
    return message(offset) | {
        "msg_value": json.dumps({"schema": {}, "payload": payload})
    }


def test_resume_existing_lake_preserves_legacy_schema_and_partition_layout(
    spark, tmp_path
):
    lake_path = tmp_path / "lake"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    legacy_table = make_arrow_table(LAKE_FILE_SCHEMA, [lake_row("old")]).rename_columns(
        {"reported_at": "timestamp"}
    )
    (lake_path / "2025/04/01").mkdir(parents=True)
    pq.write_table(legacy_table, lake_path / "2025/04/01/old.parquet")
    messages = [
        make_unwrapped_message(1, lake_row("new")),
        make_unwrapped_message(2, lake_row("new")),
        make_unwrapped_message(3, lake_row("odd", "infinity")),
    ]
    append_parquet_file(
        tmp_path / "topic",
        MESSAGES_SCHEMA,
        [*messages, message(4) | {"msg_value": None}, message(5) | {"msg_value": "{"}],
    )

    def run_job():
        messages_df = read_parquet_stream(
            spark, str(tmp_path / "topic"), MESSAGES_SCHEMA
        )
        resume_existing_lake(
            messages_df, str(lake_path), str(tmp_path / "checkpoint"), warehouse
        )

    with stop_at_commit("/2025/04/03/", committed=True):
        run_job()
    run_job()
    assert [
        pq.read_schema(file).names for file in lake_path.glob("2025/04/03/*.parquet")
    ] == [legacy_table.column_names]
    reported_at = at("2025-04-01 08:00")
    staged_rows = to_sorted_tuples(
        warehouse.staging.read(), "station_id", "reported_at"
    )
    assert staged_rows == [
        ("new", reported_at),
        ("new", reported_at),
        ("old", reported_at),
    ]
    assert to_sorted_tuples(warehouse.set_aside.read(), "station_id") == [("odd",)]
