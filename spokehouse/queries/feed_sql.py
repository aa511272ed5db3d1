"""DuckDB SQL for parsing and validating feed payloads and catalogs."""

from spokehouse.queries.inputs_sql import (
    unnest_json_array,
    has_json_type,
    instant,
    integer,
    is_number,
    json_field,
    parsed,
    string,
    json_text,
    as_bigint,
)

_MIXED_TYPE_FIELDS = ("renting", "returning", "last_updated", "ebikes", "slots")
_PAYMENT_TERMINAL = f"coalesce({json_field('more', 'payment-terminal')}, {json_field('more', 'payment_terminal')})"


def number(value: str) -> str:
    is_numeric_string = (
        f"regexp_full_match({string(value)}, ' *[+-]?[0-9.]+([eE][+-]?[0-9]+)? *')"
    )
    return f"CASE WHEN {is_number(value)} OR {is_numeric_string} THEN try_cast({json_text(value)} AS DOUBLE) END"


def _as_boolean(value: str) -> str:
    normalized = (
        f"coalesce(CAST({as_bigint(value)} AS VARCHAR), lower({json_text(value)}))"
    )
    return f"""CASE WHEN {normalized} IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                    WHEN {normalized} IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END"""


def _as_string_array(value: str) -> str:
    all_strings = f"list_has_all(['VARCHAR'], json_type({value}, '$[*]'))"
    items = f"json_extract_string({value}, '$[*]')"
    return (
        f"CASE WHEN {has_json_type(value, 'ARRAY')} AND {all_strings} THEN {items} END"
    )


def _as_company_list(value: str) -> str:
    return f"CASE WHEN {has_json_type(value, 'VARCHAR')} THEN [{json_text(value)}] ELSE {_as_string_array(value)} END"


def _as_object(value: str) -> str:
    return f"CASE WHEN {has_json_type(value, 'OBJECT')} THEN {value} END"


def _format_mixed_type(value: str) -> str:
    return f"""coalesce('"' || {string(value)} || '"', CAST({as_bigint(value)} AS VARCHAR))"""


def _check_required(parser, parent: str, *keys: str) -> str:
    return " AND ".join(
        f"({parser(json_field(parent, key))}) IS NOT NULL" for key in keys
    )


def _check_optional(parser, parent: str, *keys: str) -> str:
    return " AND ".join(
        f"({has_json_type(json_field(parent, key), 'NULL')} OR {_check_required(parser, parent, key)})"
        for key in keys
    )


def _is_valid_summary(value: str) -> str:
    location = json_field(value, "location")
    return f"""({_check_required(string, value, "id", "name", "href")}
        AND {_check_required(_as_company_list, value, "company")} AND {_check_required(string, location, "city", "country")}
        AND {_check_required(number, location, "latitude", "longitude")}
        AND {_check_optional(string, value, "gbfs_href")} AND {_check_optional(_as_boolean, value, "ebikes")})"""


def repaired(text: str) -> str:
    return f"CASE WHEN {text} LIKE '%+%Z' THEN ({text})[:-2] ELSE {text} END"


IS_VALID_STATION = f"""({_check_required(string, "item", "id", "name", "timestamp")}
    AND {_check_required(number, "item", "latitude", "longitude")}
    AND {_check_required(integer, "item", "free_bikes")} AND {_check_optional(integer, "item", "empty_slots")}
    AND {_check_optional(_as_object, "item", "extra")} AND {_check_optional(string, "more", "uid")}
    AND {_check_optional(_format_mixed_type, "more", *_MIXED_TYPE_FIELDS)} AND {_check_optional(_as_boolean, "more", "has_ebikes")}
    AND ({has_json_type(_PAYMENT_TERMINAL, "NULL")} OR ({_as_boolean(_PAYMENT_TERMINAL)}) IS NOT NULL)
    AND {_check_optional(_as_string_array, "more", "payment")} AND {_check_optional(_as_object, "more", "rental_uris")})"""

_IS_VALID_VEHICLE = f"""({_check_required(string, "item", "id", "timestamp")}
    AND {_check_required(number, "item", "latitude", "longitude")}
    AND {_check_optional(_as_object, "item", "extra")} AND {_check_optional(string, "item", "kind")})"""


def _mixed_type_json(name: str) -> str:
    value = json_field("more", name)
    return f"CASE WHEN {is_number(value)} THEN to_json({as_bigint(value)}) ELSE {value} END"


_RENTAL_URIS = f"json_normalize({_as_object(json_field('more', 'rental_uris'))})::JSON"
_EXTRA_JSON = f"""CASE WHEN {has_json_type("more", "OBJECT")} THEN CAST(json_object(
    'uid', {string(json_field("more", "uid"))}, 'renting', {_mixed_type_json("renting")},
    'returning', {_mixed_type_json("returning")}, 'last_updated', {_mixed_type_json("last_updated")},
    'has_ebikes', {_as_boolean(json_field("more", "has_ebikes"))}, 'ebikes', {_mixed_type_json("ebikes")},
    'payment', {json_field("more", "payment")}, 'payment_terminal', {_as_boolean(_PAYMENT_TERMINAL)},
    'slots', {_mixed_type_json("slots")}, 'rental_uris', {_RENTAL_URIS}) AS VARCHAR) END"""

# CTEs that parse and validate the responses, then flatten the valid ones into snapshots.
FEED_CTES = f"""
documents AS MATERIALIZED (
    SELECT * EXCLUDE (document, body), strlen(body) AS body_bytes,
           {_as_object(json_field("document", "network"))} AS network,
           {string(json_field("network", "location", "city"))} AS city,
           CASE WHEN body IS NULL THEN 'no_body' WHEN document IS NULL THEN 'malformed'
                WHEN network IS NULL THEN 'no_network' ELSE 'ok' END AS state
    FROM (SELECT *, {parsed("body")} AS document FROM feed_payloads)),
networks AS MATERIALIZED (
    SELECT *, {_is_valid_summary("network")} AND {has_json_type(json_field("network", "stations"), "ARRAY")} AS usable
    FROM documents),
listed_stations AS MATERIALIZED (
    SELECT *, {IS_VALID_STATION} AS sound FROM (
        SELECT *, {json_field("item", "extra")} AS more
        FROM (SELECT payload_id, {unnest_json_array(json_field("network", "stations"))} FROM documents))),
listed_vehicles AS MATERIALIZED (
    SELECT *, {_IS_VALID_VEHICLE} AS sound
    FROM (SELECT payload_id, {unnest_json_array(json_field("network", "vehicles"))} FROM documents)),
verdicts AS MATERIALIZED (
    SELECT * EXCLUDE (network), json_array_length(network, '$.stations')::BIGINT AS station_count,
           CASE WHEN state != 'ok' THEN state WHEN NOT whole THEN 'bad_network'
                WHEN faulty_stations > 0 THEN 'bad_station'
                WHEN faulty_vehicles > 0 THEN 'bad_vehicle' ELSE 'valid' END AS verdict
    FROM (SELECT *, usable AND {has_json_type(json_field("network", "vehicles"), "ARRAY", "NULL")} AS whole
          FROM networks) AS judged
    LEFT JOIN (SELECT payload_id, count(*) AS faulty_stations FROM listed_stations WHERE NOT sound
               GROUP BY ALL) AS s USING (payload_id)
    LEFT JOIN (SELECT payload_id, count(*) AS faulty_vehicles FROM listed_vehicles WHERE NOT sound
               GROUP BY ALL) AS v USING (payload_id)),
any_snapshots AS (
    SELECT run_id, payload_id, position, network_id, verdict, usable, sound, more,
           {string(json_field("item", "id"))} AS station_id, {string(json_field("item", "name"))} AS name,
           {number(json_field("item", "latitude"))} AS latitude,
           {number(json_field("item", "longitude"))} AS longitude,
           {integer(json_field("item", "free_bikes"))} AS free_bikes,
           coalesce({integer(json_field("item", "empty_slots"))}, 0) AS empty_slots,
           {integer(json_field("more", "slots"))} AS declared_slots,
           coalesce(declared_slots, free_bikes + empty_slots) AS slots,
           {string(json_field("item", "timestamp"))} AS sent_time, {repaired("sent_time")} AS reported_text,
           {instant("reported_text")} AS reported_at, fetched_at AS ingestion_timestamp, city,
           {_EXTRA_JSON} AS extra
    FROM listed_stations JOIN verdicts USING (payload_id)),
snapshots AS (FROM any_snapshots WHERE verdict = 'valid')"""

CATALOG_ENTRIES = f"""
SELECT catalog_id, fetched_at, position, {string(json_field("item", "id"))} AS network_id,
       {string(json_field("item", "name"))} AS name, {string(json_field("item", "href"))} AS href,
       {_as_company_list(json_field("item", "company"))} AS company,
       {string(json_field("item", "location", "city"))} AS city,
       {string(json_field("item", "location", "country"))} AS country,
       {number(json_field("item", "location", "latitude"))} AS latitude,
       {number(json_field("item", "location", "longitude"))} AS longitude,
       {string(json_field("item", "gbfs_href"))} AS gbfs_href, {_as_boolean(json_field("item", "ebikes"))} AS ebikes
FROM (SELECT catalog_id, fetched_at, {unnest_json_array(json_field(parsed("body"), "networks"))} FROM catalog_docs)
QUALIFY bool_and({_is_valid_summary("item")}) OVER (PARTITION BY catalog_id)"""

NETWORK_CATALOG = f"SELECT * EXCLUDE (fetched_at) FROM ({CATALOG_ENTRIES})"

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER in_order THEN '{name}' END"
    for name in ("city", "company", "country", "ebikes", "name")
)

CATALOG_CHANGES = f"""
SELECT network_id, catalog_id, fetched_at, if(is_new, 'added', 'changed') AS change,
       if(is_new, [], differing) AS changed_fields
FROM (SELECT *, row_number() OVER in_order = 1 AS is_new,
             list_filter([{_CHANGED_FIELDS}], lambda field: field IS NOT NULL) AS differing
      FROM (FROM ({CATALOG_ENTRIES})
            QUALIFY position = min(position) OVER (PARTITION BY catalog_id, network_id))
      WINDOW in_order AS (PARTITION BY network_id ORDER BY fetched_at, catalog_id))
WHERE is_new OR len(differing) > 0"""


def _array_length(key: str) -> str:
    value = json_field("network", key)
    return f"CASE WHEN {has_json_type(value, 'ARRAY')} THEN json_array_length({value})::INTEGER END"


PAYLOAD_SCAN = f"""
WITH {FEED_CTES} SELECT payload_id, network_id, state, body_bytes, city,
    {_array_length("stations")} AS station_count, {_array_length("vehicles")} AS vehicle_count FROM documents"""

# Excludes ``detail``, whose exact text is unspecified.
PAYLOAD_VERDICTS = f"""
WITH {FEED_CTES} SELECT payload_id, verdict,
    CASE WHEN whole THEN coalesce(faulty_stations, 0)::INTEGER END AS bad_stations,
    CASE WHEN whole THEN coalesce(faulty_vehicles, 0)::INTEGER END AS bad_vehicles FROM verdicts"""

STATION_EXPLODE = f"""
WITH {FEED_CTES} SELECT payload_id, position, network_id, city, station_id, ingestion_timestamp
FROM snapshots"""

STATION_CAPACITY = f"""
WITH {FEED_CTES} SELECT payload_id, position, free_bikes, empty_slots, slots,
    declared_slots IS NOT NULL AS declared FROM snapshots"""

TIMESTAMP_REPAIR = f"""
WITH {FEED_CTES} SELECT payload_id, position, sent_time, reported_text, reported_at FROM snapshots"""

STATION_NORMALIZE = f"""
WITH {FEED_CTES} SELECT payload_id, position, station_id, name, latitude, longitude, free_bikes,
    empty_slots, slots, reported_text, reported_at, ingestion_timestamp, city FROM snapshots"""

STATION_EXTRA = f"""
WITH {FEED_CTES} SELECT payload_id, position, {string(json_field("more", "uid"))} AS uid,
    {_format_mixed_type(json_field("more", "renting"))} AS renting, {_format_mixed_type(json_field("more", "returning"))} AS "returning",
    {_format_mixed_type(json_field("more", "last_updated"))} AS last_updated,
    {_as_boolean(json_field("more", "has_ebikes"))} AS has_ebikes, {_format_mixed_type(json_field("more", "ebikes"))} AS ebikes,
    {_as_string_array(json_field("more", "payment"))} AS payment, {_as_boolean(_PAYMENT_TERMINAL)} AS payment_terminal,
    {_format_mixed_type(json_field("more", "slots"))} AS slots,
    CAST({_RENTAL_URIS} AS VARCHAR) AS rental_uris, extra AS extra_json
FROM snapshots"""

FEED_SCHEMA_DRIFT = f"""
WITH {FEED_CTES}, members AS (
    SELECT payload_id, scope, unnest(json_keys(holder)) AS field, unnest(json_type(holder, '$.*')) AS kind
    FROM (SELECT payload_id, 'station' AS scope, {_as_object("item")} AS holder FROM listed_stations
          UNION ALL SELECT payload_id, 'extra', {_as_object("more")} FROM listed_stations))
SELECT network_id, scope, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       if(scope = 'station',
          field IN ('id', 'name', 'latitude', 'longitude', 'timestamp', 'free_bikes', 'empty_slots', 'extra'),
          field IN ('uid', 'renting', 'returning', 'last_updated', 'has_ebikes', 'ebikes', 'payment',
                    'payment-terminal', 'payment_terminal', 'slots', 'rental_uris')) AS declared
FROM members JOIN documents USING (payload_id) GROUP BY ALL"""

NETWORK_OUTAGES = f"""
WITH {FEED_CTES}, numbered AS (
    SELECT *, count(*) FILTER (verdict = 'valid') OVER (
        PARTITION BY network_id ORDER BY fetched_at DESC, payload_id DESC) AS stretch
    FROM verdicts)
SELECT network_id, first(payload_id ORDER BY fetched_at, payload_id) AS first_payload_id,
       min(fetched_at) AS started_at, count(*) FILTER (verdict != 'valid') AS failures,
       max(fetched_at) FILTER (verdict = 'valid') AS recovered_at
FROM numbered GROUP BY network_id, stretch HAVING failures > 0"""
