"""Tests for change data capture (CDC) messages, the Kafka topic and the data lake."""

import json

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spokehouse.operators import changes
from spokehouse.schemas import LAKE_SCHEMA, MESSAGES_SCHEMA, STORE_SCHEMA
from spokehouse.sources import topic
from spokehouse.sources.lake import append_batch, list_lake_files, read_lake, write_lake
from spokehouse.streaming import capture
from spokehouse.streaming.runner import (
    run_available_now,
    read_parquet_stream,
    start_periodic_query,
)
from tests.builders import at, make_df, lake_row, append_parquet_file, message, reading
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.stops import stop_at_commit


def test_encoded_message_contains_schema_and_row_payload(spark):
    row = reading(
        time="2025-04-01 08:00:00.000001",
        free_bikes=None,
        name='"🚲"\n',
        extra='{"uid": "1"}',
    )
    encoded = changes.encode(
        make_df(spark, STORE_SCHEMA, [row]), "r", at("2025-04-03 06:00")
    ).first()
    key = json.loads(encoded.msg_key)
    value = json.loads(encoded.msg_value)
    iso_timestamp = "2025-04-01T08:00:00.000001Z"
    assert key["payload"] == {
        "city": "X",
        "station_id": "A",
        "reported_at": iso_timestamp,
    }
    assert value["payload"] == {
        "before": None,
        "after": row
        | {"reported_at": iso_timestamp, "ingestion_timestamp": iso_timestamp},
        "source": {"schema": "bikeshare", "table": "stations"},
        "op": "r",
        "ts_ms": 1_743_660_000_000,
    }
    for envelope in (key, value):
        assert [field["field"] for field in envelope["schema"]["fields"]] == list(
            envelope["payload"]
        )


def test_kafka_records_are_read_as_messages(spark):
    expected = message(9, row=lake_row("🚲"))
    record = {"offset": 9, "topic": "changes", "timestamp": expected["sent_at"]}
    record |= {
        "key": expected["msg_key"].encode(),
        "value": expected["msg_value"].encode(),
    }
    schema = "key binary, value binary, topic string, offset long, timestamp timestamp"
    assert_same_rows(
        topic.from_kafka_records(make_df(spark, schema, [record])), [expected]
    )


def test_archive_partitions_by_message_time_and_limits_records_per_file(
    spark, tmp_path
):
    rows = [lake_row(str(i), "2025-04-01T23:59:00Z") for i in range(5)]
    late_messages = [
        message(offset, row=row, sent="2025-04-02 00:01")
        for offset, row in enumerate(rows)
    ]
    append_parquet_file(
        tmp_path / "topic",
        MESSAGES_SCHEMA,
        [*late_messages, message(5, "d", rows[0]), message(6) | {"msg_value": None}],
    )
    lake_path = tmp_path / "lake"
    messages_df = read_parquet_stream(spark, str(tmp_path / "topic"), MESSAGES_SCHEMA)
    job = capture.archive(messages_df, str(lake_path), records_per_file=2)
    query = start_periodic_query(job, str(tmp_path / "checkpoint"), every="1 second")
    query.processAllAvailable()
    query.stop()
    run_available_now(job, str(tmp_path / "checkpoint"))
    files = list(lake_path.glob("year=2025/month=04/day=02/*.parquet"))
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [1, 2, 2]
    archived_rows = to_sorted_tuples(
        read_lake(spark, str(lake_path)), "station_id", "folder"
    )
    assert archived_rows == [(str(n), "2025/04/02") for n in range(5)]


def test_bootstrap_loads_stored_rows_only_once(spark, tmp_path):
    lake_path = str(tmp_path / "lake")
    checkpoint = str(tmp_path / "checkpoint")
    snapshot_time = at("2025-04-03 06:00")
    messages_df = read_parquet_stream(spark, str(tmp_path / "topic"), MESSAGES_SCHEMA)
    store_df = make_df(spark, STORE_SCHEMA, [reading("A")])
    run_available_now(
        capture.bootstrap(store_df, messages_df, lake_path, snapshot_time, checkpoint),
        checkpoint,
    )
    pre_snapshot_message = message(1, row=lake_row("A"), sent="2025-04-03 05:59:59.999")
    append_parquet_file(
        tmp_path / "topic",
        MESSAGES_SCHEMA,
        [pre_snapshot_message, message(2, row=lake_row("B"), sent="2025-04-03 06:00")],
    )
    updated_store_df = make_df(spark, STORE_SCHEMA, [reading("A"), reading("B")])
    run_available_now(
        capture.bootstrap(
            updated_store_df, messages_df, lake_path, snapshot_time, checkpoint
        ),
        checkpoint,
    )
    archived_df = read_lake(spark, lake_path, capture.BOOTSTRAPPED_FILE)
    assert to_sorted_tuples(archived_df, "station_id", "op") == [("A", "r"), ("B", "c")]


def test_batch_writes_and_streams_with_separate_checkpoints_share_lake(spark, tmp_path):
    lake_path, bootstrap_checkpoint, archive_checkpoint = (
        str(tmp_path / name) for name in ("lake", "first", "second")
    )
    write_lake(make_df(spark, LAKE_SCHEMA, [lake_row("written")]), lake_path)
    messages_df = read_parquet_stream(spark, str(tmp_path / "topic"), MESSAGES_SCHEMA)
    run_available_now(
        capture.bootstrap(
            make_df(spark, STORE_SCHEMA, [reading("stored")]),
            messages_df,
            lake_path,
            at("2025-04-03"),
            bootstrap_checkpoint,
        ),
        bootstrap_checkpoint,
    )
    append_parquet_file(
        tmp_path / "topic", MESSAGES_SCHEMA, [message(1, row=lake_row("changed"))]
    )
    run_available_now(capture.archive(messages_df, lake_path), archive_checkpoint)
    assert to_sorted_tuples(read_lake(spark, lake_path), "station_id") == [
        ("changed",),
        ("stored",),
        ("written",),
    ]


def test_batch_commits_atomically_and_exactly_once_across_failures(spark, tmp_path):
    lake_path = str(tmp_path / "lake")
    checkpoint = str(tmp_path / "checkpoint")
    for _ in range(2):
        append_parquet_file(
            tmp_path / "topic",
            MESSAGES_SCHEMA,
            [message(day, row=lake_row(), sent=f"2025-04-0{day}") for day in (1, 2)],
        )
    job = capture.archive(
        read_parquet_stream(
            spark, str(tmp_path / "topic"), MESSAGES_SCHEMA, batch_limit=1
        ),
        lake_path,
    )
    for failure_path, expected_count in (
        ("/_publishing/", 0),
        ("/day=01/", 0),
        ("/_published/", 2),
    ):
        with stop_at_commit(failure_path, committed=True):
            run_available_now(job, checkpoint)
        assert (
            read_lake(spark, lake_path).count()
            == len(list_lake_files(spark, lake_path))
            == expected_count
        )
    run_available_now(job, checkpoint)
    assert read_lake(spark, lake_path).count() == 4


def test_failed_write_leaves_no_files_in_date_partitions(spark, tmp_path):
    df = make_df(spark, LAKE_SCHEMA, [lake_row(str(i)) for i in range(8)]).repartition(
        4
    )
    failing_df = df.withColumn(
        "name", F.expr("IF(name = '7', raise_error('lost task'), name)")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        append_batch(failing_df, str(tmp_path), "batch", records_per_file=1)
    append_batch(df, str(tmp_path), "batch")
    assert_same_rows(read_lake(spark, str(tmp_path)), df)


def test_change_log_keeps_only_key_and_metadata_for_deletes(spark, tmp_path):
    placeholder_row = lake_row(name="", ingestion_timestamp="1970-01-01T00:00:00Z")
    append_parquet_file(
        tmp_path / "topic", MESSAGES_SCHEMA, [message(1, "d", placeholder_row)]
    )
    log_path = str(tmp_path / "log")
    messages_df = read_parquet_stream(spark, str(tmp_path / "topic"), MESSAGES_SCHEMA)
    run_available_now(
        capture.change_log(messages_df, log_path), str(tmp_path / "checkpoint")
    )
    logged_row = read_lake(spark, log_path, capture.CHANGE_LOG_FILE).first().asDict()
    non_null_columns = {name for name, value in logged_row.items() if value is not None}
    assert non_null_columns == {
        "msg_offset",
        "op",
        "folder",
        "city",
        "station_id",
        "reported_at",
    }


def test_reads_hive_and_plain_partition_layouts_together(spark, tmp_path):
    df = make_df(
        spark,
        LAKE_SCHEMA,
        [lake_row("A", folder="2025/03/31"), lake_row("B", "infinity")],
    )
    lake_path = str(tmp_path / "lake")
    assert read_lake(spark, lake_path).isEmpty()
    write_lake(df, lake_path)
    write_lake(df, lake_path, plain_names=True)
    assert (tmp_path / "lake/2025/04/01").is_dir() and (
        tmp_path / "lake/year=2025/month=04/day=01"
    ).is_dir()
    assert_same_rows(read_lake(spark, lake_path), df.union(df))


def test_folder_filter_prunes_partitions(spark, tmp_path):
    write_lake(
        make_df(spark, LAKE_SCHEMA, [lake_row()]), str(tmp_path), plain_names=True
    )
    # This deliberately corrupt file fails the read unless its partition is pruned.
    (tmp_path / "2025/03/31").mkdir(parents=True)
    (tmp_path / "2025/03/31/broken.parquet").write_text("not Parquet")
    assert read_lake(spark, str(tmp_path)).filter("folder >= '2025/04/01'").count() == 1
