"""Consumers of the store's change data capture (CDC) stream: the lake archive, a replica, and an audit."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from spokehouse.functions.times import HOUR, parse_timestamp, period_start
from spokehouse.operators import changes
from spokehouse.operators.rows import join_lookup
from spokehouse.operators.staging import parse_timestamps
from spokehouse.schemas import (
    LAKE_FILE_SCHEMA,
    MESSAGES_SCHEMA,
    READING_KEY,
    STORE_SCHEMA,
)
from spokehouse.sources.files import HadoopFileSystem
from spokehouse.sources.lake import RECORDS_PER_FILE, to_partition_folder, lake_sink
from spokehouse.sources.merging import RevisionedTable, UpsertTable, find_new_rows
from spokehouse.sources.table import Table
from spokehouse.streaming.runner import read_parquet_stream, for_each_batch

BOOTSTRAPPED_FILE = StructType([*LAKE_FILE_SCHEMA, StructField("op", StringType())])
CHANGE_LOG_FILE = StructType([MESSAGES_SCHEMA["msg_offset"], *BOOTSTRAPPED_FILE])


def archive(
    messages_df: DataFrame, lake_root: str, records_per_file: int = RECORDS_PER_FILE
) -> DataStreamWriter:
    """Append the after image of each change to the lake, partitioned by the date its message was sent.

    Deletes, tombstones, changes to other tables and malformed messages are ignored.
    """
    output_df = changes.new_rows(messages_df).select(
        *LAKE_FILE_SCHEMA.names, to_partition_folder("sent_at")
    )
    return lake_sink(output_df, lake_root, records_per_file)


def archive_unwrapped(
    messages_df: DataFrame, lake_root: str, records_per_file: int = RECORDS_PER_FILE
) -> DataStreamWriter:
    """Like ``archive``, for messages without a CDC envelope and a lake whose event time column is ``timestamp``."""
    output_df = (
        changes.parse_flat_messages(messages_df)
        .select("*", to_partition_folder("sent_at"))
        .drop("sent_at")
    )
    return lake_sink(output_df, lake_root, records_per_file)


def change_log(messages_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Like ``archive``, but include offsets, operations and deletes so that history can be replayed.

    Non-key reading columns are set to null for deletes, because their messages carry only placeholder values.
    """
    value_cols = [name for name in LAKE_FILE_SCHEMA.names if name not in READING_KEY]
    changes_df = changes.station_changes(messages_df)
    changes_df = changes_df.withColumns(
        {name: F.when(F.col("op") != "d", F.col(name)) for name in value_cols}
    )
    return lake_sink(
        changes_df.select(*CHANGE_LOG_FILE.names, to_partition_folder("sent_at")),
        output_dir,
    )


def bootstrap(
    store_df: DataFrame,
    messages_df: DataFrame,
    lake_root: str,
    start_time: dt.datetime,
    checkpoint_dir: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataStreamWriter:
    """Archive an initial snapshot of the store at ``start_time``, then the changes committed from then on.

    The snapshot is saved under ``checkpoint_dir`` and read in the first micro-batch of the same
    stream, so no live change is visible before it and a restart doesn't duplicate it.
    """
    spark = store_df.sparkSession
    snapshot_path = f"{checkpoint_dir}/initial_rows"
    fs = HadoopFileSystem(spark, checkpoint_dir)
    if not fs.exists(snapshot_path):
        temp_path = f"{checkpoint_dir}/_draft-{uuid.uuid4().hex}"
        changes.format_timestamp_columns(store_df).select(
            *LAKE_FILE_SCHEMA.names
        ).write.parquet(temp_path)
        fs.move(temp_path, snapshot_path)
    snapshot_df = read_parquet_stream(
        spark, snapshot_path, LAKE_FILE_SCHEMA
    ).withColumns({"op": F.lit("r"), "sent_at": F.lit(start_time)})
    changes_df = changes.new_rows(messages_df).filter(
        F.col("ts_ms") >= F.unix_micros(F.lit(start_time)) / 1000
    )
    combined_df = snapshot_df.unionByName(changes_df.select(*snapshot_df.columns))
    output_df = combined_df.select(
        *BOOTSTRAPPED_FILE.names, to_partition_folder("sent_at")
    )
    return lake_sink(output_df, lake_root, records_per_file)


class Replica:
    """A replica of the store, kept in sync by applying its inserts, updates and deletes.

    Each key stores the offset of its latest change, and deleted keys are kept as soft deletes, so an
    out-of-order message can't overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType(
            [
                *STORE_SCHEMA,
                MESSAGES_SCHEMA["msg_offset"],
                StructField("deleted", BooleanType()),
            ]
        )
        self._rows = UpsertTable(
            spark, root, schema, "reported_at", READING_KEY, ["msg_offset"]
        )

    def seed(self, store_df: DataFrame) -> None:
        """Load the store's rows as the initial snapshot, unless the replica is already initialized."""
        if not self._rows.table.exists():
            metadata_exprs = ["CAST(NULL AS BIGINT) AS msg_offset", "false AS deleted"]
            self._rows.table.replace(store_df.selectExpr("*", *metadata_exprs))

    def follow(self, messages_df: DataFrame) -> DataStreamWriter:
        changes_df = changes.station_changes(messages_df).withColumns(
            {
                "reported_at": F.col("instant"),
                "ingestion_timestamp": parse_timestamp("ingestion_timestamp"),
                "deleted": F.col("op") == "d",
            }
        )
        return for_each_batch(
            changes_df.select(*self._rows.table.schema.names), self._apply
        )

    def read(self) -> DataFrame:
        return self._rows.read().filter("NOT deleted").select(*STORE_SCHEMA.names)

    def _apply(self, batch_df: DataFrame, _: int) -> None:
        self._rows.offer(batch_df)


class ArchiveAudit:
    """Reconciles change messages with the lake, counting how many were archived per city and hour.

    Either side may arrive first, with any delay, so a stream-stream join would need unbounded state.
    Instead, both sides are written to a ledger table partitioned by event time. A message and its lake
    row share the same city and hour, so each micro-batch recomputes only the affected city-hours.
    """

    _MATCH = (*READING_KEY, "free_bikes")
    _LEDGER = """city string, station_id string, reported_at timestamp, free_bikes int,
                 sent_hour timestamp, msg_offset bigint"""
    _COUNTS = """reading_hour timestamp, city string, sent_hour timestamp, messages bigint,
                 archived bigint, first_missing_offset bigint"""

    def __init__(self, spark: SparkSession, root: str):
        self._ledger = Table(
            spark, f"{root}/ledger", self._LEDGER, dated_by="reported_at"
        )
        key_cols = ["reading_hour", "city", "sent_hour"]
        self._counts = RevisionedTable(
            spark, f"{root}/counts", self._COUNTS, "reading_hour", key_cols
        )

    def follow(self, messages_df: DataFrame, lake_df: DataFrame) -> DataStreamWriter:
        sent_df = changes.new_rows(messages_df).withColumns(
            {
                "reported_at": F.col("instant"),
                "sent_hour": period_start("sent_at", HOUR),
            }
        )
        entries_df = sent_df.select(*self._ledger.schema.names).unionByName(
            parse_timestamps(lake_df).select(*self._MATCH), allowMissingColumns=True
        )
        return for_each_batch(entries_df, self._apply)

    def read(self) -> DataFrame:
        return (
            self._counts.read()
            .groupBy("city", "sent_hour")
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("archived").alias("archived"),
                F.min("first_missing_offset").alias("first_missing_offset"),
            )
        )

    def _apply(self, batch_df: DataFrame, _: int) -> None:
        self._ledger.append(find_new_rows(self._ledger, batch_df))
        reading_hour = period_start("reported_at", HOUR).alias("reading_hour")
        affected_keys_df = batch_df.select("city", reading_hour).distinct()
        candidates_df = self._ledger.read_periods(
            self._ledger.periods_of(batch_df)
        ).select("*", reading_hour)
        ledger_df = join_lookup(
            candidates_df, affected_keys_df, affected_keys_df.columns, "left_semi"
        )
        archived_df = ledger_df.filter("msg_offset IS NULL").selectExpr(
            *self._MATCH, "true AS landed"
        )
        sent_df = ledger_df.filter("msg_offset IS NOT NULL")
        counts_df = (
            join_lookup(sent_df, archived_df.distinct(), self._MATCH, "left")
            .groupBy("reading_hour", "city", "sent_hour")
            .agg(
                F.expr("count(*) AS messages"),
                F.expr("count(landed) AS archived"),
                F.expr("min(IF(landed, NULL, msg_offset)) AS first_missing_offset"),
            )
        )
        self._counts.revise(counts_df, affected_keys_df)
