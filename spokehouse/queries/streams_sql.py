"""DuckDB SQL for the final results of the streaming jobs, computed in one batch."""

from spokehouse.queries.capture_sql import STATION_CHANGES
from spokehouse.queries.feed_sql import FEED_CTES
from spokehouse.queries.ingestion_sql import first_accepted_per_key
from spokehouse.queries.inputs_sql import (
    KEY,
    LAKE_WITH_PARSED_REPORTED_AT,
    STAGING_COLUMNS,
    STATUS,
    STORE_COLUMNS,
    TYPED_LAKE,
    qualify_last_row,
    instant,
)

_TIEBREAK_COLUMNS = (
    "ingestion_timestamp, free_bikes, empty_slots, slots, name, latitude, longitude"
)

STREAM_INGEST = f"WITH {FEED_CTES} {first_accepted_per_key('FROM snapshots', 'run_id', 'payload_id, position')}"

STREAM_CDC_REPLICA = f"""
WITH deciding AS (
    SELECT * REPLACE (instant AS reported_at, {instant("ingestion_timestamp")} AS ingestion_timestamp)
    FROM ({STATION_CHANGES}) {qualify_last_row("city, station_id, instant", "msg_offset")})
SELECT {STORE_COLUMNS} FROM stored_snapshots ANTI JOIN deciding USING ({KEY})
UNION ALL SELECT {STORE_COLUMNS} FROM deciding WHERE op != 'd'"""

STREAM_ARCHIVE_AUDIT = f"""
SELECT city, date_trunc('hour', sent_at) AS sent_hour, count(*) AS messages,
       count(*) FILTER (landed) AS archived, min(msg_offset) FILTER (NOT landed) AS first_missing_offset
FROM (SELECT *, EXISTS (
          FROM ({LAKE_WITH_PARSED_REPORTED_AT}) AS lake
          WHERE lake.city = sent.city AND lake.station_id = sent.station_id
            AND lake.reported_at = sent.instant
            AND lake.free_bikes IS NOT DISTINCT FROM sent.free_bikes) AS landed
      FROM ({STATION_CHANGES}) AS sent WHERE op != 'd')
GROUP BY ALL"""

STREAM_STAGE_DEDUPE = f"""
SELECT {STAGING_COLUMNS} FROM ({TYPED_LAKE}) {qualify_last_row(KEY, f"folder, {_TIEBREAK_COLUMNS}")}"""

STREAM_STATION_HEALTH = f"""
SELECT city, station_id, name, latitude, longitude, free_bikes, empty_slots, slots,
       reported_at AS last_updated, {STATUS} AS status
FROM ({TYPED_LAKE}) {qualify_last_row("city, station_id", f"reported_at, {_TIEBREAK_COLUMNS}")}"""

STREAM_CITY_WINDOWS = f"""
SELECT city, time_bucket(INTERVAL 30 MINUTE, instant) - to_minutes(earlier) AS window_start,
       count(*) AS readings, count(*) FILTER (free_bikes = 0) AS empty_readings,
       avg(free_bikes) AS avg_free_bikes
FROM (SELECT *, unnest([0, 30]) AS earlier FROM (
          FROM ({STATION_CHANGES}) WHERE op IN ('r', 'c')
          QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY city, station_id, instant)))
GROUP BY ALL"""

STREAM_STATION_VELOCITY = f"""
SELECT city, station_id, CAST(reported_at AS DATE) AS date,
       sum(greatest(-change, 0))::BIGINT AS rentals, sum(greatest(change, 0))::BIGINT AS "returns"
FROM (SELECT *, bikes - lag(bikes) OVER (PARTITION BY city, station_id ORDER BY reported_at) AS change
      FROM (SELECT {KEY}, max(free_bikes)::BIGINT AS bikes FROM ({LAKE_WITH_PARSED_REPORTED_AT})
            WHERE free_bikes IS NOT NULL GROUP BY ALL))
WHERE change IS NOT NULL GROUP BY ALL"""

STREAM_ANOMALY_ALERTS = f"""
SELECT DISTINCT {KEY}, free_bikes, expected_bikes,
       abs(free_bikes - expected_bikes) / nullif(deviation, 0) AS z_score
FROM (SELECT *, hour(reported_at) AS hour_of_day FROM ({LAKE_WITH_PARSED_REPORTED_AT})) AS arriving
JOIN (SELECT city, station_id, hour(reported_at) AS hour_of_day, avg(free_bikes) AS expected_bikes,
             stddev_samp(free_bikes) AS deviation
      FROM staged_readings WHERE CAST(reported_at AS DATE) < DATE '2025-03-31' GROUP BY ALL) AS usual
USING (city, station_id, hour_of_day)
WHERE z_score > 2 + 1e-9"""

STREAM_EMPTY_SESSIONS = f"""
SELECT city, station_id, min(reported_at) AS first_empty, max(reported_at) AS last_empty,
       count(*) AS reports
FROM (SELECT *, count(*) FILTER (reported_at >= earlier + INTERVAL 75 MINUTE) OVER (
                    PARTITION BY city, station_id ORDER BY reported_at) AS incident
      FROM (SELECT *, lag(reported_at) OVER (PARTITION BY city, station_id ORDER BY reported_at) AS earlier
            FROM (SELECT DISTINCT {KEY} FROM ({LAKE_WITH_PARSED_REPORTED_AT}) WHERE free_bikes = 0)))
GROUP BY city, station_id, incident"""
