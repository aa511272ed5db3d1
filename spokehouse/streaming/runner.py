"""Run streaming jobs and replay static tables through them.

A job is an unstarted ``DataStreamWriter``, so the same job can either process the available data
on a schedule or be left running.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spokehouse.session import cached
from spokehouse.sources.files import HadoopFileSystem

NUM_DELIVERIES = 3


class LiveView(Protocol):
    """A materialized view maintained by a streaming job. Its tables are tied to one checkpoint."""

    follow: Callable[..., DataStreamWriter]

    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_limit: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders.

    Related files, such as one run's responses, should land together through a single folder rename.
    ``batch_limit`` caps the files per micro-batch so that a backlog is processed incrementally.
    Files are never split, so a run landed as one file stays in one micro-batch.
    """
    HadoopFileSystem(spark, folder).make_folder(folder)
    # By default Spark ignores files more than a week older than the newest it has seen.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if batch_limit:
        options["maxFilesPerTrigger"] = batch_limit
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Cache each micro-batch and pass it to ``process_batch`` with its batch ID.

    An interrupted batch is reprocessed on restart, so ``process_batch`` must be idempotent.
    """

    def process_cached_batch(rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            process_batch(rows, batch_id)

    return stream.writeStream.foreachBatch(process_cached_batch)


def run_available_now(job: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    query = (
        job.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def start_periodic_query(
    job: DataStreamWriter, checkpoint: str, every: str
) -> StreamingQuery:
    """Start a job with a processing-time trigger interval such as ``"30 minutes"``."""
    return (
        job.option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


class ReplaySource:
    """A table range-partitioned on a numeric column into similarly sized deliveries for replay.

    Rows with equal values are delivered together. ``stream`` reads the rows delivered so far.
    """

    def __init__(self, rows: DataFrame, order: Column, folder: str):
        fractions = [i / NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)]
        boundaries = (
            rows.agg(F.percentile_approx(order, fractions, 100)).first()[0] or []
        )
        delivery_index = sum(
            (F.when(order > boundary, 1).otherwise(0) for boundary in boundaries),
            F.lit(0),
        )
        self._files = HadoopFileSystem(rows.sparkSession, folder)
        self._pending = f"{folder}/pending"
        self._delivered = f"{folder}/delivered"
        rows.withColumn("delivery", delivery_index).write.partitionBy(
            "delivery"
        ).parquet(self._pending)
        self.stream = read_parquet_stream(
            rows.sparkSession, self._delivered, rows.schema
        )

    def deliver(self, delivery_index: int) -> None:
        pending_path = f"{self._pending}/delivery={delivery_index}"
        if self._files.exists(pending_path):
            self._files.move(pending_path, f"{self._delivered}/{delivery_index}")


def replay(job: DataStreamWriter, checkpoint: str, *sources: ReplaySource) -> None:
    """Run a job over replay sources, restarting it from the checkpoint for each delivery."""
    for delivery_index in range(NUM_DELIVERIES):
        for source in sources:
            source.deliver(delivery_index)
        run_available_now(job, checkpoint)
