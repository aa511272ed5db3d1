"""DuckDB SQL for ingestion runs and batch loads into the store."""

from spokehouse.queries.feed_sql import FEED_CTES
from spokehouse.queries.inputs_sql import KEY, STORE_COLUMNS, instant

_OUT_OF_RANGE = "NOT BETWEEN -2147483648 AND 2147483647"
_IS_STORABLE = f"""coalesce(
    length(station_id) <= 255 AND length(name) <= 255 AND length(city) <= 100
    AND reported_at IS NOT NULL AND ingestion_timestamp IS NOT NULL
    AND (free_bikes {_OUT_OF_RANGE} OR empty_slots {_OUT_OF_RANGE} OR slots {_OUT_OF_RANGE}) IS NOT TRUE,
    false)"""
_BATCHES = (
    f"SELECT * REPLACE ({instant('reported_at')} AS reported_at) FROM snapshot_batches"
)

_SELECTED_NETWORKS_CTE = r"""
chosen AS (
    SELECT run_id, started_at, network_id, count(*) AS mentions
    FROM (SELECT run_id, started_at, unnest(CASE
              WHEN coalesce(networks, '') = '' THEN (SELECT list(network_id) FROM default_networks)
              ELSE [trimmed FOR trimmed IN
                    [regexp_replace(item, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
                     FOR item IN split(networks, ',')]
                    IF trimmed != ''] END) AS network_id
          FROM ingest_runs)
    GROUP BY ALL)"""

_OUTCOMES_CTE = """
outcomes AS (
    SELECT run_id, network_id, started_at, count(*) FILTER (verdict = 'valid') > 0 AS loaded,
           sum(station_count) FILTER (verdict = 'valid') AS stations,
           arg_max(verdict, payload_id) AS last_verdict
    FROM chosen LEFT JOIN verdicts USING (run_id, network_id) GROUP BY ALL)"""


def first_accepted_per_key(source_sql: str, batch_column: str, order: str) -> str:
    """Build a query for the first row per key among batches that satisfy the store's constraints."""
    return f"""
    SELECT * REPLACE (free_bikes::INTEGER AS free_bikes, empty_slots::INTEGER AS empty_slots,
                      slots::INTEGER AS slots)
    FROM (SELECT {STORE_COLUMNS}
          FROM (FROM ({source_sql}) QUALIFY bool_and({_IS_STORABLE}) OVER (PARTITION BY {batch_column}))
          QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {batch_column}, {order}) = 1)"""


def _insert_if_absent(source_sql: str) -> str:
    return f"""SELECT {STORE_COLUMNS} FROM stored_snapshots UNION ALL
               SELECT * FROM ({source_sql}) AS offered ANTI JOIN stored_snapshots USING ({KEY})"""


NETWORK_SELECT = f"""
WITH {_SELECTED_NETWORKS_CTE}
SELECT run_id, network_id, mentions, count(body) AS responses, count(body) = 0 AS missing
FROM chosen LEFT JOIN feed_payloads USING (run_id, network_id) GROUP BY ALL"""

_EXTRACTED = "FROM snapshots SEMI JOIN chosen USING (run_id, network_id)"

INGEST_ALL = f"""
WITH {FEED_CTES}, {_SELECTED_NETWORKS_CTE}
SELECT run_id, payload_id, position, {STORE_COLUMNS}
FROM (SELECT * REPLACE (reported_text AS reported_at) {_EXTRACTED})"""

INGEST_SUMMARY = f"""
WITH {FEED_CTES}, {_SELECTED_NETWORKS_CTE}, {_OUTCOMES_CTE}
SELECT run_id, count(*) FILTER (loaded) AS networks_loaded, count(*) FILTER (NOT loaded) AS networks_failed,
       coalesce(sum(stations), 0)::BIGINT AS stations_extracted
FROM ingest_runs LEFT JOIN outcomes USING (run_id) GROUP BY ALL"""

# Excludes ``error``, whose exact text is unspecified.
FAILURE_REASONS = f"""
WITH {FEED_CTES}, {_SELECTED_NETWORKS_CTE}, {_OUTCOMES_CTE}
SELECT run_id, network_id AS network,
       CASE WHEN coalesce(last_verdict, 'no_body') = 'no_body' THEN 'not_fetched'
            WHEN last_verdict LIKE 'bad%' THEN 'invalid' ELSE last_verdict END AS reason,
       started_at AS logged_at
FROM outcomes WHERE NOT loaded"""

INGEST_RUN = f"""
WITH {FEED_CTES}, {_SELECTED_NETWORKS_CTE} {_insert_if_absent(first_accepted_per_key(_EXTRACTED, "run_id", "payload_id, position"))}"""

# For the embedded database, which ignores trailing spaces in keys.
INGEST_TO_DATABASE = f"""
WITH {FEED_CTES}, {_SELECTED_NETWORKS_CTE},
judged AS (SELECT *, bool_and({_IS_STORABLE}) OVER (PARTITION BY run_id) AS accepted {_EXTRACTED}),
classed AS (
    SELECT run_id, reported_at, accepted, accepted AND known IS NULL AND row_number() OVER (
               PARTITION BY accepted, {KEY} ORDER BY run_id, payload_id, position) = 1 AS is_new
    FROM (SELECT * REPLACE (rtrim(city, ' ') AS city, rtrim(station_id, ' ') AS station_id) FROM judged) AS offered
    LEFT JOIN (SELECT DISTINCT rtrim(city, ' ') AS city, rtrim(station_id, ' ') AS station_id, reported_at,
                      true AS known FROM stored_snapshots) AS held USING ({KEY}))
SELECT run_id, CASE bool_and(accepted) WHEN true THEN 'stored' WHEN false THEN 'rejected'
                    ELSE 'no_stations' END AS outcome,
       (outcome = 'rejected')::INTEGER AS exit_code, count(accepted) AS extracted,
       count(*) FILTER (is_new) AS inserted, max(reported_at) FILTER (is_new) AS newest
FROM ingest_runs LEFT JOIN classed USING (run_id) GROUP BY run_id"""

STATION_SALVAGE = f"""
WITH {FEED_CTES}
SELECT payload_id, position, if(kept, 'kept', if(sound, 'unstorable', 'invalid')) AS outcome,
       if(kept, city, NULL) AS city, if(kept, station_id, NULL) AS station_id,
       if(kept, reported_at, NULL) AS reported_at, if(kept, free_bikes, NULL)::INTEGER AS free_bikes,
       if(kept, empty_slots, NULL)::INTEGER AS empty_slots, if(kept, slots, NULL)::INTEGER AS slots
FROM (SELECT *, sound AND {_IS_STORABLE} AS kept FROM any_snapshots WHERE usable)"""

_CONSTRAINT_CHECKS = [
    *(
        (name, "null", f"{name} IS NULL")
        for name in (*KEY.split(", "), "name", "ingestion_timestamp")
    ),
    ("station_id", "too_long", "length(station_id) > 255"),
    ("name", "too_long", "length(name) > 255"),
    ("city", "too_long", "length(city) > 100"),
    *(
        (name, "out_of_range", f"{name} {_OUT_OF_RANGE}")
        for name in ("free_bikes", "empty_slots", "slots")
    ),
    (
        "reported_at",
        "bad_time",
        f"reported_at IS NOT NULL AND ({instant('reported_at')}) IS NULL",
    ),
]

STORE_CONSTRAINTS = " UNION ALL ".join(
    f"""SELECT arrival_id, '{name}' AS column_name, batch_id, '{rule}' AS rule
        FROM snapshot_batches WHERE {violation_condition}"""
    for name, rule, violation_condition in _CONSTRAINT_CHECKS
)

STORE_INSERT_ABSENT = f"""
WITH judged AS (SELECT *, bool_and({_IS_STORABLE}) OVER (PARTITION BY batch_id) AS accepted FROM ({_BATCHES})),
classed AS (
    SELECT batch_id, CASE
        WHEN NOT accepted THEN 'rolled_back' WHEN known THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY accepted, {KEY} ORDER BY batch_id, arrival_id) > 1
        THEN 'repeated' ELSE 'inserted' END AS fate
    FROM judged LEFT JOIN (SELECT {KEY}, true AS known FROM stored_snapshots) AS held USING ({KEY}))
SELECT batch_id, count(*) AS offered, count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'rolled_back') AS rolled_back
FROM classed GROUP BY ALL"""

STORE_AFTER_BATCHES = _insert_if_absent(
    first_accepted_per_key(_BATCHES, "batch_id", "arrival_id")
)
