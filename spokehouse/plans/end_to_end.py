"""End-to-end pipeline: responses, store, CDC topic, lake, staging, marts, serving."""

import datetime as dt

from spokehouse.plans import ingestion, marts
from spokehouse.schemas import MESSAGES_SCHEMA
from spokehouse.sources import landing, topic
from spokehouse.sources.consumed import ConsumedFiles
from spokehouse.sources.dataset import repartition_for_parsing
from spokehouse.sources.files import get_input_files
from spokehouse.sources.logs import FailureLog
from spokehouse.sources.serving import ServingSchema
from spokehouse.sources.stores import ParquetStore
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming import capture
from spokehouse.streaming.runner import run_available_now, read_parquet_stream


def feed_to_marts(
    landing_path: str,
    root: str,
    serving: ServingSchema,
    today: dt.date,
    layout: str = "parquet",
) -> None:
    """Run the responses in ``landing_path`` through every stage under ``root`` and publish the marts.

    Stages communicate only through storage, and each reads incrementally from the previous one.
    Rerun the job to recover from an interruption at any stage or to process newly landed responses.
    """
    spark = serving.spark
    store = ParquetStore(spark, f"{root}/store")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    topic_path = f"{root}/topic"
    lake_path = f"{root}/lake"

    input_files = get_input_files(landing.read_responses(spark, landing_path, layout))
    with ConsumedFiles(spark, f"{root}/checkpoints/responses").new_among(
        input_files
    ) as new_files:
        if new_files:
            payloads = repartition_for_parsing(
                landing.LAYOUTS[layout](spark, *new_files)
            )
            ingestion.ingest_everything(
                payloads, store, FailureLog(spark, f"{root}/failures")
            )
    topic.publish_inserts(store, topic_path, dt.datetime.now(dt.UTC))
    archive_job = capture.archive(
        read_parquet_stream(spark, topic_path, MESSAGES_SCHEMA), lake_path
    )
    run_available_now(archive_job, f"{root}/checkpoints/archive")
    marts.refresh(lake_path, warehouse, today, load="absent")
    marts.publish(warehouse, serving)
