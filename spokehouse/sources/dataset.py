"""Readers for the input dataset: a directory with one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse import schemas

TABLES = {
    "catalog_docs": schemas.CATALOG_DOCS_SCHEMA,
    "default_networks": schemas.DEFAULT_NETWORKS_SCHEMA,
    "ingest_runs": schemas.RUNS_SCHEMA,
    "feed_payloads": schemas.PAYLOADS_SCHEMA,
    "snapshot_batches": schemas.BATCHES_SCHEMA,
    "stored_snapshots": schemas.STORE_SCHEMA,
    "change_messages": schemas.MESSAGES_SCHEMA,
    "lake_rows": schemas.LAKE_SCHEMA,
    "staged_readings": schemas.STAGING_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def load_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_for_parsing(load(spark, data_dir, name))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition JSON documents, if needed, so that parsing uses every core.

    JSON compresses about 50x, so a file too small to be split can still be expensive to parse.
    Only input with fewer partitions than cores is repartitioned, using its first column as the key.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def read_default_networks(spark: SparkSession, path: str) -> list[str]:
    """Return the network IDs polled by default. This is small, static configuration, so it is safe to collect."""
    return [
        row.network_id
        for row in spark.read.schema(schemas.DEFAULT_NETWORKS_SCHEMA)
        .parquet(path)
        .collect()
    ]


def load_default_networks(spark: SparkSession, data_dir: str) -> list[str]:
    return read_default_networks(spark, f"{data_dir}/default_networks.parquet")
