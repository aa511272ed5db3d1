"""DuckDB SQL fragments for parsing the input tables. The session time zone must be UTC."""

STORE_COLUMNS = """station_id, name, latitude, longitude, free_bikes, empty_slots, slots,
    reported_at, ingestion_timestamp, city, extra"""
STAGING_COLUMNS = """station_id, name, city, latitude, longitude, free_bikes, empty_slots, slots,
    reported_at, ingestion_timestamp"""
KEY = "city, station_id, reported_at"
STATUS = "CASE WHEN free_bikes = 0 THEN 'Empty' WHEN empty_slots = 0 THEN 'Full' ELSE 'Healthy' END"

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"


def instant(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') THEN try_cast({text} AS TIMESTAMPTZ) END"


def qualify_last_row(partition: str, order: str) -> str:
    """Build a QUALIFY clause that keeps each partition's last row by ``order``, with nulls sorted lowest."""
    desc_order = ", ".join(
        f"{name.strip()} DESC NULLS LAST" for name in order.split(",")
    )
    return f"QUALIFY row_number() OVER (PARTITION BY {partition} ORDER BY {desc_order}) = 1"


def asc_nulls_first(order: str) -> str:
    return ", ".join(f"{name.strip()} NULLS FIRST" for name in order.split(","))


def parsed(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN try_cast({text} AS JSON) END"


def json_field(value: str, *keys: str) -> str:
    path = "".join(f'."{key}"' for key in keys)
    return f"json_extract({value}, '${path}')"


def json_text(value: str) -> str:
    return f"json_extract_string({value}, '$')"


def has_json_type(value: str, *types: str) -> str:
    """Build a predicate that matches any of the given DuckDB JSON types; a missing value has type NULL."""
    type_list = ", ".join(f"'{name}'" for name in types)
    return f"(coalesce(json_type({value}), 'NULL') IN ({type_list}))"


def is_number(value: str) -> str:
    return has_json_type(value, "BIGINT", "UBIGINT", "DOUBLE")


def string(value: str) -> str:
    return f"CASE WHEN {has_json_type(value, 'VARCHAR')} THEN {json_text(value)} END"


def as_bigint(value: str) -> str:
    is_integral = (
        f"{is_number(value)} AND try_cast({json_text(value)} AS DOUBLE) % 1 = 0"
    )
    return f"CASE WHEN {is_integral} THEN try_cast({json_text(value)} AS BIGINT) END"


def integer(value: str) -> str:
    is_integer_string = f"regexp_full_match({string(value)}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer_string} THEN try_cast({json_text(value)} AS BIGINT) ELSE {as_bigint(value)} END"


def unnest_json_array(array: str) -> str:
    """Build SELECT expressions that unnest a JSON array into ``item`` and its zero-based ``position``."""
    items = f"json_extract({array}, '$[*]')"
    return f"unnest({items}) AS item, CAST(generate_subscripts({items}, 1) - 1 AS INTEGER) AS position"


LAKE_WITH_PARSED_REPORTED_AT = f"""
SELECT * FROM (SELECT * REPLACE ({instant("reported_at")} AS reported_at) FROM lake_rows)
WHERE reported_at IS NOT NULL"""

TYPED_LAKE = f"""
SELECT * FROM (
    SELECT * REPLACE ({instant("ingestion_timestamp")} AS ingestion_timestamp)
    FROM ({LAKE_WITH_PARSED_REPORTED_AT}))
WHERE ingestion_timestamp IS NOT NULL"""

CORRECTED_READINGS = f"""
SELECT * FROM staged_readings
{qualify_last_row(KEY, "ingestion_timestamp, free_bikes, empty_slots, slots")}"""

COUNT_CHANGES = """
SELECT *, CAST(free_bikes AS BIGINT) - lag(free_bikes) OVER (
    PARTITION BY city, station_id ORDER BY reported_at, ingestion_timestamp, free_bikes) AS change
FROM staged_readings WHERE free_bikes IS NOT NULL"""
