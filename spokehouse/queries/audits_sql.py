"""DuckDB SQL for the data quality checks and reconciliations."""

from spokehouse.queries.capture_sql import DECODED_MESSAGES, STATION_CHANGES
from spokehouse.queries.inputs_sql import (
    KEY,
    LAKE_WITH_PARSED_REPORTED_AT,
    TYPED_LAKE,
    instant,
)

READING_QUALITY = f"""
SELECT city, CAST(reported_at AS DATE) AS date, count(*) AS readings,
       count(*) - count(DISTINCT (station_id, reported_at)) AS repeated_keys,
       count(DISTINCT (station_id, reported_at)) FILTER (variants > 1) AS conflicting_keys,
       count(*) FILTER (free_bikes IS NULL OR empty_slots IS NULL OR slots IS NULL) AS null_counts,
       count(*) FILTER (free_bikes < 0 OR empty_slots < 0 OR slots < 0) AS negative_counts,
       count(*) FILTER (free_bikes::BIGINT + empty_slots > slots) AS over_capacity,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90
                        OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)) AS bad_places,
       count(*) FILTER (reported_at > ingestion_timestamp) AS future_times
FROM staged_readings
JOIN (SELECT {KEY}, count(DISTINCT (free_bikes, empty_slots, slots)) AS variants
      FROM staged_readings GROUP BY ALL) AS counted USING ({KEY})
GROUP BY ALL"""

_VALUE_COLUMNS = "(name, latitude, longitude, free_bikes, empty_slots, slots)"

STORE_LAKE_RECONCILE = f"""
SELECT city, CAST(reported_at AS DATE) AS date, count(*) FILTER (matched) AS matching,
       count(*) FILTER (in_store AND copies > 0 AND NOT matched) AS differing,
       count(*) FILTER (copies = 0) AS store_only, count(*) FILTER (NOT in_store) AS lake_only,
       sum(greatest(copies - 1, 0))::BIGINT AS surplus_lake_rows
FROM (SELECT {KEY}, count(kept) > 0 AS in_store, count(archived) AS copies,
             bool_or(kept IS NOT DISTINCT FROM archived) AS matched
      FROM (SELECT {KEY}, {_VALUE_COLUMNS} AS kept FROM stored_snapshots) AS store
      FULL JOIN (SELECT {KEY}, {_VALUE_COLUMNS} AS archived FROM ({LAKE_WITH_PARSED_REPORTED_AT})) AS lake USING ({KEY})
      GROUP BY ALL)
GROUP BY ALL"""

LATE_ROW_AUDIT = f"""
SELECT city, folder, count(*) AS row_count, count(*) FILTER (skipped) AS skipped_rows,
       count(DISTINCT (station_id, reported_at)) FILTER (skipped AND known IS NULL) AS lost_readings,
       min(reported_at) FILTER (skipped AND known IS NULL) AS oldest_lost
FROM (SELECT *, reported_at <= (SELECT max(reported_at) FROM staged_readings) AS skipped
      FROM ({LAKE_WITH_PARSED_REPORTED_AT})) AS lake
LEFT JOIN (SELECT DISTINCT {KEY}, true AS known FROM staged_readings) AS held USING ({KEY})
GROUP BY ALL"""

_ORDER = "ORDER BY reported_at, ingestion_timestamp, city, free_bikes"

STATION_ID_COLLISIONS = f"""
SELECT station_id, count(DISTINCT city) AS cities, count(*) AS readings,
       count(DISTINCT (city, reported_at)) - count(DISTINCT reported_at) AS clashing_keys,
       coalesce(sum(abs(free_bikes::BIGINT - mixed)), 0)::BIGINT AS mixed_activity,
       coalesce(sum(abs(free_bikes::BIGINT - separate)), 0)::BIGINT AS separate_activity
FROM (SELECT *, lag(free_bikes) OVER (PARTITION BY station_id, free_bikes IS NULL {_ORDER}) AS mixed,
             lag(free_bikes) OVER (PARTITION BY station_id, city, free_bikes IS NULL {_ORDER}) AS separate
      FROM staged_readings)
GROUP BY station_id HAVING cities > 1"""

STALLED_STATIONS = f"""
SELECT {KEY}, count(DISTINCT batch_id) AS batches, min(ingestion_timestamp) AS first_polled,
       max(ingestion_timestamp) AS last_polled,
       (epoch_us(last_polled) - epoch_us(reported_at)) / 6e7 AS stale_minutes
FROM (SELECT * REPLACE ({instant("reported_at")} AS reported_at) FROM snapshot_batches)
WHERE city IS NOT NULL AND station_id IS NOT NULL AND reported_at IS NOT NULL
  AND ingestion_timestamp IS NOT NULL
GROUP BY {KEY} HAVING batches >= 4"""

CHANGE_STREAM_HEALTH = f"""
SELECT date_trunc('hour', sent_at) AS sent_hour, count(*) FILTER (is_change AND op != 'd') AS new_rows,
       count(*) FILTER (is_change AND op = 'd') AS deletes, count(*) - count(msg_value) AS tombstones,
       count(*) FILTER (source_table != 'stations') AS other_tables,
       count(*) - new_rows - deletes - tombstones - other_tables AS damaged,
       avg(delay) FILTER (is_change) AS avg_delay_seconds,
       max(delay) FILTER (is_change) AS max_delay_seconds,
       count(*) FILTER (is_change AND msg_offset > first_offset) AS redelivered
FROM (SELECT *, (epoch_ms(sent_at) - ts_ms) / 1000 AS delay,
             min(msg_offset) OVER (PARTITION BY msg_value) AS first_offset
      FROM ({DECODED_MESSAGES}))
GROUP BY sent_hour"""

CITY_SPELLINGS = """
SELECT first(city) OVER (same_city ORDER BY readings DESC, city) AS usual_spelling, *
FROM (SELECT city, count(*) AS readings, count(DISTINCT station_id) AS stations
      FROM staged_readings GROUP BY city)
WINDOW same_city AS (PARTITION BY lower(nfc_normalize(trim(city, ' '))))
QUALIFY count(*) OVER same_city > 1"""

CLOCK_OFFSETS = """
SELECT city, station_id, count(*) AS readings,
       -min(epoch_us(ingestion_timestamp) - epoch_us(reported_at)) / 6e7 AS offset_minutes
FROM staged_readings GROUP BY ALL HAVING abs(offset_minutes) > 30 AND count(DISTINCT reported_at) >= 3"""

DATA_FRESHNESS = f"""
WITH seen AS (
    SELECT 'store' AS stage, {KEY}, ingestion_timestamp FROM stored_snapshots
    UNION ALL SELECT 'topic', city, station_id, instant, {instant("ingestion_timestamp")} AS polled
              FROM ({STATION_CHANGES}) WHERE op != 'd' AND polled IS NOT NULL
    UNION ALL SELECT 'lake', {KEY}, ingestion_timestamp FROM ({TYPED_LAKE})
    UNION ALL SELECT 'staging', {KEY}, ingestion_timestamp FROM staged_readings)
SELECT *, (epoch_us(max(newest_poll) OVER (PARTITION BY city)) - epoch_us(newest_poll)) / 6e7 AS minutes_behind
FROM (SELECT city, stage, count(DISTINCT station_id) AS stations, max(reported_at) AS newest_reading,
             max(ingestion_timestamp) AS newest_poll
      FROM (SELECT DISTINCT city, unnest(['store', 'topic', 'lake', 'staging']) AS stage FROM seen) AS wanted
      LEFT JOIN seen USING (city, stage) GROUP BY ALL)"""
