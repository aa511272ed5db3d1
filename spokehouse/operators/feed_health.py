"""Feed monitoring: outages, schema drift and catalog changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import json_values as js
from spokehouse.functions.feed_schema import EXTRA_SCHEMA, STATION_SCHEMA, declared_keys
from spokehouse.operators import feed
from spokehouse.operators.rows import least_per_key
from spokehouse.operators.timeline import Timeline
from spokehouse.session import checkpoint_reliably

TRACKED_ATTRIBUTES = ("city", "company", "country", "ebikes", "name")


def schema_drift(payloads: DataFrame) -> DataFrame:
    """Profile each network's station and extra fields by JSON type, with first and last seen times."""
    stations_expr = js.at("document", "network.stations", "array<map<string, variant>>")
    scopes = "'station', station, 'extra', try_cast(station['extra'] AS map<string, variant>)"
    is_declared = F.when(
        F.col("scope") == "station", F.col("field").isin(declared_keys(STATION_SCHEMA))
    )
    return (
        feed.with_document(payloads)
        .selectExpr("network_id", "fetched_at", f"explode({stations_expr}) AS station")
        .selectExpr(
            "network_id", "fetched_at", f"stack(2, {scopes}) AS (scope, members)"
        )
        .selectExpr(
            "network_id", "fetched_at", "scope", "explode(members) AS (field, value)"
        )
        .withColumn("json_type", F.expr(js.json_type("value")))
        .groupBy("network_id", "scope", "field", "json_type")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn(
            "declared",
            is_declared.otherwise(F.col("field").isin(declared_keys(EXTRA_SCHEMA))),
        )
    )


def network_outages(payloads: DataFrame) -> DataFrame:
    """Find runs of consecutive failed or invalid responses per network, with their recovery times."""
    attempts = checkpoint_reliably(
        feed.validate_payloads(payloads).selectExpr(
            "network_id", "fetched_at", "payload_id", "verdict != 'valid' AS failed"
        )
    )
    status_runs = Timeline.of(attempts, ["network_id"]).runs(
        ["fetched_at", "payload_id"], same=["failed"], following=["fetched_at"]
    )
    return (
        status_runs.rows()
        .filter("failed")
        .selectExpr(
            "network_id",
            "payload_id AS first_payload_id",
            "fetched_at AS started_at",
            "run_rows AS failures",
            "next_fetched_at AS recovered_at",
        )
    )


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Detect when each network in ``feed.network_catalog`` first appeared and when its details changed."""
    entries = checkpoint_reliably(
        catalog.select(
            "network_id",
            "catalog_id",
            "fetched_at",
            "position",
            F.struct(*TRACKED_ATTRIBUTES).alias("details"),
        )
    )
    with_previous = (
        Timeline.of(entries, ["network_id"])
        .apply(lambda df: least_per_key(df, ["network_id", "catalog_id"], ["position"]))
        .walk(["fetched_at", "catalog_id"], previous=["details"])
        .rows()
    )
    changed_field_exprs = ", ".join(
        f"IF(prev_details IS NULL OR details.{name} <=> prev_details.{name}, NULL, '{name}')"
        for name in TRACKED_ATTRIBUTES
    )
    return with_previous.filter("NOT details <=> prev_details").selectExpr(
        "network_id",
        "catalog_id",
        "fetched_at",
        "IF(prev_details IS NULL, 'added', 'changed') AS change",
        f"array_compact(array({changed_field_exprs})) AS changed_fields",
    )
