"""Read and write the data lake: Parquet files partitioned by the date their messages were sent.

Partition folders use either a plain (``2025/04/01``) or Hive-style (``year=2025/month=04/day=01``) layout.
A partition may contain readings from any date, so partitions must never be pruned by event time.

Readers pick up every file in a partition, whoever wrote it, so writers must add only complete files.
A batch is written to a temporary folder, which is renamed to ``_publishing/<batch>``. Its files are then
moved into the date partitions, and the folder is renamed to ``_published/<batch>``. A retry uses these
markers to resume where the previous attempt stopped.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from spokehouse.functions.times import utc_date
from spokehouse.schemas import FEED_TIMESTAMP_FIELD, LAKE_FILE_SCHEMA
from spokehouse.sources.files import HadoopFileSystem, get_input_files
from spokehouse.sources.table import (
    would_write_small_files,
    create_empty_df,
    unsorted_writes,
)

RECORDS_PER_FILE = 5_000_000
FIRST_FOLDER, LAST_FOLDER = "", "9999/12/31"
_PARTITION_LEVELS = ("year", "month", "day")
_PLAIN_PARTITION_GLOB = "[0-9]*/[0-9]*/[0-9]*"
_HIVE_PARTITION_GLOB = "/".join(f"{level}=*" for level in _PARTITION_LEVELS)
_PARTITION_KEY_PATTERN = "[a-z]+="
# Separates the batch ID prefix from the rest of a file name.
_BATCH_SEPARATOR = "--"


def to_partition_folder(timestamp: Column | str) -> Column:
    """Convert a message timestamp to the ``folder`` partition column, formatted as ``YYYY/MM/DD``."""
    return F.translate(utc_date(timestamp).cast("string"), "-", "/").alias("folder")


def read_lake(
    spark: SparkSession, root: str, schema: StructType = LAKE_FILE_SCHEMA
) -> DataFrame:
    """Read all published rows from both partition layouts, adding ``folder`` as ``YYYY/MM/DD``.

    Filtering on ``folder`` prunes files without opening them.
    """
    fs = HadoopFileSystem(spark, root)
    pending_batches = _list_pending_batches(fs, root)
    df = _scan(spark, _list_day_folders(fs, root), schema)
    batch_id = F.substring_index("file_name", _BATCH_SEPARATOR, 1)
    return df.filter(
        ~batch_id.isin(*pending_batches, *_list_pending_batches(fs, root))
    ).drop("file_name")


def list_lake_files(
    spark: SparkSession, root: str, start: str = FIRST_FOLDER, end: str = LAST_FOLDER
) -> list[str]:
    """List the published files in an inclusive range of partitions, for use with ``read_lake_files``."""
    fs = HadoopFileSystem(spark, root)
    pending_batches = _list_pending_batches(fs, root)
    folders = [
        path
        for path in _list_day_folders(fs, root)
        if start <= _strip_partition_keys(_get_partition_path(path)) <= end
    ]
    paths = get_input_files(_scan(spark, folders, LAKE_FILE_SCHEMA))
    pending_batches += _list_pending_batches(fs, root)
    return [
        path
        for path in paths
        if path.rsplit("/", 1)[1].split(_BATCH_SEPARATOR)[0] not in pending_batches
    ]


def read_lake_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return _scan(spark, paths, LAKE_FILE_SCHEMA).drop("file_name")


def _scan(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read lake files, taking the event time from either ``reported_at`` or the feed's ``timestamp`` column."""
    if not paths:
        metadata_fields = [
            StructField(name, StringType()) for name in ("folder", "file_name")
        ]
        return create_empty_df(spark, StructType([*schema, *metadata_fields]))
    reader = spark.read.schema(
        StructType([*schema, StructField(FEED_TIMESTAMP_FIELD, StringType())])
    )
    partition_expr = (
        "substring_index(substring_index(_metadata.file_path, '/', -4), '/', 3)"
    )
    return (
        reader.parquet(*paths, pathGlobFilter="*.parquet")
        .withColumn("reported_at", F.coalesce("reported_at", FEED_TIMESTAMP_FIELD))
        .selectExpr(
            *schema.names,
            f"regexp_replace({partition_expr}, '{_PARTITION_KEY_PATTERN}', '') AS folder",
            "_metadata.file_name",
        )
    )


def _list_day_folders(fs: HadoopFileSystem, root: str) -> list[str]:
    return fs.matching(f"{root}/{_HIVE_PARTITION_GLOB}") + fs.matching(
        f"{root}/{_PLAIN_PARTITION_GLOB}"
    )


def _get_partition_path(folder: str) -> str:
    return "/".join(folder.split("/")[-len(_PARTITION_LEVELS) :])


def _strip_partition_keys(partition_path: str) -> str:
    return re.sub(_PARTITION_KEY_PATTERN, "", partition_path)


def _list_pending_batches(fs: HadoopFileSystem, root: str) -> list[str]:
    """List batches that may be only partially published. Readers call this before and after listing files."""
    return fs.names(f"{root}/_publishing")


def write_lake(
    df: DataFrame,
    root: str,
    plain_names: bool | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Append ``df`` to the lake, rebalancing on its ``folder`` column to avoid small files."""
    append_batch(
        df.hint("rebalance", "folder"),
        root,
        uuid.uuid4().hex,
        plain_names,
        records_per_file,
    )


def copy_to_lake(df: DataFrame, root: str, plain_names: bool | None = None) -> None:
    """Like ``write_lake``, but shuffle only if needed to avoid small files. ``df`` should be cheap to scan twice."""
    if would_write_small_files(df, F.col("folder")):
        write_lake(df, root, plain_names)
        return
    with unsorted_writes(df.sparkSession):
        append_batch(df, root, uuid.uuid4().hex, plain_names)


def lake_sink(
    df: DataFrame, root: str, records_per_file: int = RECORDS_PER_FILE
) -> DataStreamWriter:
    """Build an exactly-once sink that appends a stream with a ``folder`` column to the lake.

    Each batch is identified by the checkpointed query ID and the micro-batch ID, so multiple
    streams can write to the same lake.
    """

    def write_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "The stream's id is unknown; PYSPARK_PIN_THREAD must not be turned off"
            )
        append_batch(
            batch_df, root, f"{query_id}-{batch_id}", records_per_file=records_per_file
        )

    return df.writeStream.foreachBatch(write_micro_batch)


def append_batch(
    df: DataFrame,
    root: str,
    batch_id: str,
    plain_names: bool | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Atomically append rows with a ``folder`` column, unless ``batch_id`` has already been published.

    ``plain_names`` selects the plain partition layout. By default, it is used if the lake already has plain partitions.
    """
    fs = HadoopFileSystem(df.sparkSession, root)
    if fs.exists(f"{root}/_published/{batch_id}"):
        return
    if not fs.exists(f"{root}/_publishing/{batch_id}"):
        temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
        partition_exprs = [
            f"split_part(folder, '/', {index}) AS {level}"
            for index, level in enumerate(_PARTITION_LEVELS, 1)
        ]
        writer = df.selectExpr("* EXCEPT (folder)", *partition_exprs).write.partitionBy(
            *_PARTITION_LEVELS
        )
        writer.option("maxRecordsPerFile", records_per_file).parquet(temp_path)
        fs.move(temp_path, f"{root}/_publishing/{batch_id}")
    _publish_batch(fs, root, batch_id, plain_names)


def publish_pending_batches(spark: SparkSession, root: str, prefix: str) -> None:
    """Publish fully written batches left by an interrupted writer whose batch IDs start with ``prefix``."""
    fs = HadoopFileSystem(spark, root)
    for batch_id in _list_pending_batches(fs, root):
        if batch_id.startswith(prefix):
            _publish_batch(fs, root, batch_id, None)


def _publish_batch(
    fs: HadoopFileSystem, root: str, batch_id: str, plain_names: bool | None
) -> None:
    if plain_names is None:
        plain_names = bool(fs.matching(f"{root}/[0-9]*"))
    for path in fs.matching(
        f"{root}/_publishing/{batch_id}/{_HIVE_PARTITION_GLOB}/*.parquet"
    ):
        folder, file_name = path.rsplit("/", 1)
        partition_path = (
            _strip_partition_keys(_get_partition_path(folder))
            if plain_names
            else _get_partition_path(folder)
        )
        fs.move(
            path, f"{root}/{partition_path}/{batch_id}{_BATCH_SEPARATOR}{file_name}"
        )
    fs.move(f"{root}/_publishing/{batch_id}", f"{root}/_published/{batch_id}")
