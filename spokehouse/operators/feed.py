"""Validate the feed's JSON documents and flatten them into networks, stations and vehicles.

Each document is parsed once and validated within its own row using array expressions. Nothing
here shuffles, so parallelism matches that of the input scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import json_values as js
from spokehouse.functions.feed_schema import (
    EXTRA_SCHEMA,
    LOCATION,
    STATION_SCHEMA,
    SUMMARY_SCHEMA,
    VEHICLE_SCHEMA,
    Schema,
    declared_keys,
    first_validation_error,
    get_field_value,
)
from spokehouse.functions.times import repair_timestamp
from spokehouse.operators.rows import with_columns_evaluated_once

# Extra fields that feeds send as either a number or a string; the source type is preserved.
_MIXED_EXTRAS = ("renting", "returning", "last_updated", "ebikes", "slots")
_PARSE_ERROR_MESSAGES = {
    "no_body": "the fetch returned no body",
    "malformed": "the body is not JSON",
    "no_network": "the body has no network object",
}


def with_document(documents: DataFrame) -> DataFrame:
    """Add ``document``, the parsed ``body``, for use with ``json_values.at``."""
    return documents.withColumn("document", F.expr(js.parse_document("body")))


def _records_at(path: str, schema: Schema) -> str:
    """Build SQL that reads the array at ``path`` as structs of variants; non-objects become null."""
    return js.at(
        "document", path, f"array<{js.variant_struct_type(declared_keys(schema))}>"
    )


def _validation_errors(array_column: str, schema: Schema) -> str:
    """Build SQL that returns one error message per array element that violates ``schema``."""
    message_expr = f"concat('{array_column}[', index, ']', {first_validation_error('element', schema)})"
    return (
        f"array_compact(transform({array_column}, (element, index) -> {message_expr}))"
    )


def _with_network(payloads: DataFrame) -> DataFrame:
    """Add ``network``, a struct of the summary fields, and ``state``, the body's parse status."""
    state_expr = f"""CASE WHEN body IS NULL THEN 'no_body'
                     WHEN NOT {js.is_well_formed("document")} THEN 'malformed'
                     WHEN network IS NULL THEN 'no_network' ELSE 'ok' END"""
    return (
        with_document(payloads)
        .withColumn(
            "network",
            F.expr(
                js.at("document", "network", js.variant_struct_type(SUMMARY_SCHEMA))
            ),
        )
        .withColumn("state", F.expr(state_expr))
    )


def _city() -> str:
    return js.cast_strict("try_variant_get(network.location, '$.city')", "string")


def _non_body_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "body"]


def describe_payloads(payloads: DataFrame) -> DataFrame:
    """Summarize each response's parse status, size, city and counts without validating it."""

    def array_size_at(path: str) -> str:
        return f"array_size({_records_at(path, {})})"

    return _with_network(payloads).selectExpr(
        "payload_id",
        "network_id",
        "state",
        "CAST(octet_length(body) AS BIGINT) AS body_bytes",
        f"{_city()} AS city",
        f"{array_size_at('network.stations')} AS station_count",
        f"{array_size_at('network.vehicles')} AS vehicle_count",
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each response against the feed schema. One invalid element rejects the whole response.

    ``body`` is replaced by ``verdict``, ``detail`` (the first error), ``bad_stations``,
    ``bad_vehicles``, and for valid responses ``city`` and the arrays ``stations`` and ``vehicles``.
    """
    vehicles_absent = js.let(
        "listed", js.at("document", "network.vehicles"), js.is_absent("listed")
    )
    network_error_expr = f"""coalesce(
        concat('network', {first_validation_error("network", SUMMARY_SCHEMA)}),
        IF(stations IS NULL, 'network.stations must be an array', NULL),
        IF(vehicles IS NOT NULL OR {vehicles_absent}, NULL, 'network.vehicles must be an array'))"""
    verdict_expr = """CASE WHEN state != 'ok' THEN state
                      WHEN network_fault IS NOT NULL THEN 'bad_network'
                      WHEN array_size(station_faults) > 0 THEN 'bad_station'
                      WHEN array_size(vehicle_faults) > 0 THEN 'bad_vehicle' ELSE 'valid' END"""
    validated = (
        _with_network(payloads)
        .selectExpr(
            "*",
            f"{_records_at('network.stations', STATION_SCHEMA)} AS stations",
            f"{_records_at('network.vehicles', VEHICLE_SCHEMA)} AS vehicles",
        )
        .selectExpr(
            "*",
            f"{network_error_expr} AS network_fault",
            f"{_validation_errors('stations', STATION_SCHEMA)} AS station_faults",
            f"{_validation_errors('vehicles', VEHICLE_SCHEMA)} AS vehicle_faults",
        )
        .withColumn("verdict", F.expr(verdict_expr))
    )
    parse_error_cases = " ".join(
        f"WHEN '{state}' THEN '{message}'"
        for state, message in _PARSE_ERROR_MESSAGES.items()
    )
    output_exprs = {
        "verdict": "verdict",
        "bad_stations": "IF(network_fault IS NULL, array_size(station_faults), NULL)",
        "bad_vehicles": "IF(network_fault IS NULL, coalesce(array_size(vehicle_faults), 0), NULL)",
        "detail": f"""coalesce(CASE state {parse_error_cases} END, network_fault,
                               get(station_faults, 0), get(vehicle_faults, 0))""",
        "city": f"IF(verdict = 'valid', {_city()}, NULL)",
        "stations": "IF(verdict = 'valid', stations, NULL)",
        "vehicles": "IF(verdict = 'valid', vehicles, NULL)",
    }
    return with_columns_evaluated_once(validated, output_exprs).select(
        *_non_body_columns(payloads), *output_exprs
    )


def explode_stations(validated: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode valid responses into one row per station, with its ``position`` in the array.

    ``station`` and ``extra_fields`` hold the raw values. With ``keep_empty``, a failed or empty
    response is kept as one row with a null position.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return (
        validated.selectExpr("*", f"{explode_fn}(stations) AS (position, station)")
        .drop("stations", "vehicles")
        .withColumn(
            "extra_fields",
            F.expr(js.to_variant_struct("station.extra", declared_keys(EXTRA_SCHEMA))),
        )
    )


def _extra_field_exprs() -> dict[str, str]:
    """Build SQL for the ten declared extra fields of a valid station; mixed-type fields stay variants."""
    exprs = {
        name: get_field_value("extra_fields", EXTRA_SCHEMA, name)
        for name in EXTRA_SCHEMA
    }
    for name in _MIXED_EXTRAS:
        as_integer = f"CAST(try_cast({exprs[name]} AS BIGINT) AS VARIANT)"
        exprs[name] = f"IF({js.is_string(exprs[name])}, {exprs[name]}, {as_integer})"
    for name in ("has_ebikes", "payment_terminal"):
        exprs[name] = js.to_boolean(exprs[name])
    exprs["uid"] = f"try_cast({exprs['uid']} AS STRING)"
    exprs["payment"] = f"try_cast({exprs['payment']} AS ARRAY<STRING>)"
    return exprs


def _extra_json_expr() -> str:
    fields = ", ".join(
        f"'{name}', {expr}" for name, expr in _extra_field_exprs().items()
    )
    json_expr = f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))"
    return f"IF(extra_fields IS NULL, NULL, {json_expr})"


def extract_station_extras(stations: DataFrame) -> DataFrame:
    """Extract the declared extra fields of exploded stations as columns and as the stored JSON.

    Fields that may be a number or a string are rendered as ``14`` or ``"14"``.
    """
    output_exprs = _extra_field_exprs()
    for name in _MIXED_EXTRAS:
        raw_value = get_field_value("extra_fields", EXTRA_SCHEMA, name)
        quoted_string = f"""concat('"', CAST({raw_value} AS STRING), '"')"""
        integer_string = f"CAST(try_cast({raw_value} AS BIGINT) AS STRING)"
        output_exprs[name] = (
            f"IF({js.is_string(raw_value)}, {quoted_string}, {integer_string})"
        )
    output_exprs["rental_uris"] = f"CAST({output_exprs['rental_uris']} AS STRING)"
    return stations.selectExpr(
        "payload_id",
        "position",
        *(f"{expr} AS `{name}`" for name, expr in output_exprs.items()),
        f"{_extra_json_expr()} AS extra_json",
    )


def to_snapshots(stations: DataFrame) -> DataFrame:
    """Convert exploded stations to snapshots with the store's columns, without enforcing its constraints.

    A missing free dock count defaults to 0. Capacity is ``declared_slots`` if the station reports
    an integer, otherwise bikes plus docks. ``reported_at`` is repaired but remains a string.
    """
    typed = stations.selectExpr(
        "* EXCEPT (station, extra_fields)",
        "try_cast(station.id AS STRING) AS station_id",
        "try_cast(station.name AS STRING) AS name",
        "try_cast(station.latitude AS DOUBLE) AS latitude",
        "try_cast(station.longitude AS DOUBLE) AS longitude",
        "try_cast(station.free_bikes AS BIGINT) AS free_bikes",
        "coalesce(try_cast(station.empty_slots AS BIGINT), 0) AS empty_slots",
        f"{js.to_integer('extra_fields.slots')} AS declared_slots",
        "try_cast(station.timestamp AS STRING) AS sent_time",
        "fetched_at AS ingestion_timestamp",
        f"{_extra_json_expr()} AS extra",
    )
    return typed.withColumns(
        {
            "slots": F.expr(
                "coalesce(declared_slots, try_add(free_bikes, empty_slots))"
            ),
            "reported_at": repair_timestamp(F.col("sent_time")),
        }
    )


def normalize(payloads: DataFrame) -> DataFrame:
    """Return the snapshots of all valid responses, without deduplicating."""
    return to_snapshots(explode_stations(validate_payloads(payloads)))


def validate_stations(payloads: DataFrame) -> DataFrame:
    """Validate stations individually in every response that has a valid network summary.

    Returns one row per station, with its validation error in ``fault`` (null if valid) and its
    raw JSON value in ``sent``.
    """
    stations_expr = js.at("document", "network.stations", "array<variant>")
    parsed = with_columns_evaluated_once(
        _with_network(payloads),
        {
            "city": _city(),
            "listed": f"IF({first_validation_error('network', SUMMARY_SCHEMA)} IS NULL, {stations_expr}, NULL)",
        },
    )
    passthrough_columns = [*_non_body_columns(payloads), "city"]
    return (
        parsed.selectExpr(
            *passthrough_columns, "posexplode(listed) AS (position, sent)"
        )
        .withColumn("station", F.expr(js.to_variant_struct("sent", STATION_SCHEMA)))
        .selectExpr(
            "*",
            f"{js.to_variant_struct('station.extra', declared_keys(EXTRA_SCHEMA))} AS extra_fields",
            f"concat('station', {first_validation_error('station', STATION_SCHEMA)}) AS fault",
        )
    )


def explode_vehicles(validated: DataFrame) -> DataFrame:
    """Explode valid responses into one row per free-floating vehicle.

    ``seen_at`` is repaired but remains a string.
    """
    vehicles = validated.selectExpr(
        "payload_id", "network_id", "posexplode(vehicles) AS (position, vehicle)"
    )
    return vehicles.selectExpr(
        "* EXCEPT (vehicle)",
        "CAST(vehicle.id AS STRING) AS vehicle_id",
        "CAST(vehicle.kind AS STRING) AS kind",
        "try_cast(vehicle.latitude AS DOUBLE) AS latitude",
        "try_cast(vehicle.longitude AS DOUBLE) AS longitude",
        "CAST(vehicle.timestamp AS STRING) AS seen_at",
    ).withColumn("seen_at", repair_timestamp(F.col("seen_at")))


def network_catalog(documents: DataFrame) -> DataFrame:
    """Return one row per network in each valid catalog; one invalid entry rejects the whole catalog."""
    catalogs = with_document(documents).withColumn(
        "networks", F.expr(_records_at("networks", SUMMARY_SCHEMA))
    )
    all_entries_valid = f"forall(networks, entry -> {first_validation_error('entry', SUMMARY_SCHEMA)} IS NULL)"
    entries = (
        with_columns_evaluated_once(
            catalogs, {"networks": f"IF({all_entries_valid}, networks, NULL)"}
        )
        .selectExpr(
            *_non_body_columns(documents), "posexplode(networks) AS (position, entry)"
        )
        .withColumn("place", F.expr(js.to_variant_struct("entry.location", LOCATION)))
    )
    return entries.selectExpr(
        "* EXCEPT (entry, place)",
        "CAST(entry.id AS STRING) AS network_id",
        "CAST(entry.name AS STRING) AS name",
        "CAST(entry.href AS STRING) AS href",
        """coalesce(try_cast(entry.company AS ARRAY<STRING>),
                    array(CAST(entry.company AS STRING))) AS company""",
        "CAST(place.city AS STRING) AS city",
        "CAST(place.country AS STRING) AS country",
        "try_cast(place.latitude AS DOUBLE) AS latitude",
        "try_cast(place.longitude AS DOUBLE) AS longitude",
        "CAST(entry.gbfs_href AS STRING) AS gbfs_href",
        f"{js.to_boolean('entry.ebikes')} AS ebikes",
    )
