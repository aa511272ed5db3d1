"""DuckDB SQL for the availability, activity and equipment reports."""

from spokehouse.queries.feed_sql import CATALOG_ENTRIES
from spokehouse.queries.inputs_sql import (
    CORRECTED_READINGS,
    COUNT_CHANGES,
    KEY,
    LAKE_WITH_PARSED_REPORTED_AT,
    STATUS,
    unnest_json_array,
    qualify_last_row,
    integer,
    json_field,
    parsed,
    string,
)
from spokehouse.queries.marts_sql import FLOW_CATEGORY

_STATION_TIME_WINDOW = "OVER (PARTITION BY city, station_id ORDER BY reported_at)"


def _consecutive_runs(readings: str, columns: str) -> str:
    """Build gaps-and-islands SQL that groups a station's consecutive readings with equal ``columns``."""
    return f"""
    SELECT *, lead(reported_at) {_STATION_TIME_WINDOW} AS ended_at FROM (
        SELECT city, station_id, run, {columns}, min(reported_at) AS reported_at, count(*) AS readings
        FROM (SELECT *, count(*) FILTER (opens) {_STATION_TIME_WINDOW} AS run
              FROM (SELECT *, ({columns}) IS DISTINCT FROM lag(({columns})) {_STATION_TIME_WINDOW} AS opens
                    FROM ({readings})))
        GROUP BY ALL)"""


_READINGS_WITH_ATTRIBUTES = f"""
FROM staged_readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND slots IS NOT NULL
{qualify_last_row(KEY, "ingestion_timestamp, slots, name, latitude, longitude")}"""

STATION_HISTORY = f"""
SELECT city, station_id, run AS version, name, latitude, longitude, slots, reported_at AS valid_from,
       ended_at AS valid_to, readings
FROM ({_consecutive_runs(_READINGS_WITH_ATTRIBUTES, "name, latitude, longitude, slots")})"""

NETWORK_GROWTH = """
WITH lives AS (
    SELECT city, min(ingestion_timestamp)::DATE AS first_day, max(ingestion_timestamp)::DATE AS last_day
    FROM staged_readings GROUP BY city, station_id),
events AS (
    SELECT city, first_day AS date, 1 AS step, first_day = min(first_day) OVER (PARTITION BY city) AS was_there
    FROM lives
    UNION ALL SELECT city, last_day + 1, -1, false FROM lives
    QUALIFY max(last_day) OVER (PARTITION BY city) - last_day >= 3)
SELECT city, date, count(*) FILTER (was_there) AS opening_stock,
       count(*) FILTER (step > 0 AND NOT was_there) AS opened, count(*) FILTER (step < 0) AS closed,
       sum(sum(step)) OVER (PARTITION BY city ORDER BY date)::BIGINT AS in_service
FROM events GROUP BY city, date"""

STOCKOUT_EPISODES = f"""
SELECT city, station_id, reported_at AS started_at, status, ended_at, readings,
       (epoch_us(ended_at) - epoch_us(reported_at)) / 6e7 AS minutes
FROM ({_consecutive_runs(f"SELECT *, {STATUS} AS status FROM ({CORRECTED_READINGS})", "status")})
WHERE status != 'Healthy'"""

REPORTING_GAPS = f"""
SELECT gaps.city, station_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS minutes,
       heard_at > gap_end - INTERVAL 15 MINUTE AS city_silent
FROM (SELECT city, station_id, reported_at AS gap_start, lead(reported_at) {_STATION_TIME_WINDOW} AS gap_end
      FROM staged_readings QUALIFY gap_end > gap_start + INTERVAL 90 MINUTE) AS gaps
ASOF JOIN (SELECT DISTINCT city, reported_at AS heard_at FROM staged_readings) AS heard
  ON gaps.city = heard.city AND gap_start + INTERVAL 15 MINUTE <= heard_at"""

TIME_WEIGHTED_AVAILABILITY = f"""
WITH holds AS (
    SELECT *, lead(reported_at) {_STATION_TIME_WINDOW} AS replaced_at,
           least(replaced_at, reported_at + INTERVAL 6 HOUR) AS held_until
    FROM ({CORRECTED_READINGS}) QUALIFY replaced_at IS NOT NULL AND free_bikes IS NOT NULL),
pieces AS (
    SELECT *, (least(epoch_us(held_until), epoch_us(date + 1))
               - greatest(epoch_us(reported_at), epoch_us(date))) / 6e7 AS held
    FROM (SELECT *, CAST(reported_at AS DATE) + unnest([0, 1]) AS date FROM holds))
SELECT city, station_id, date, sum(held) AS covered_minutes,
       sum(held * free_bikes) / sum(held) AS avg_free_bikes,
       sum(if(free_bikes = 0, held, 0)) AS empty_minutes, sum(if(empty_slots = 0, held, 0)) AS full_minutes
FROM pieces WHERE held > 0 GROUP BY ALL"""

DOCKED_BIKES_TIMELINE = f"""
WITH reach AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, reported_at) + to_minutes(30 * unnest(range(13))) AS slot_at
    FROM staged_readings WHERE free_bikes IS NOT NULL),
contributions AS (
    FROM reach WHERE reported_at <= slot_at AND slot_at < reported_at + INTERVAL 6 HOUR
    {qualify_last_row("city, station_id, slot_at", "reported_at, ingestion_timestamp, free_bikes")})
SELECT *, max(docked_bikes) OVER (PARTITION BY city, CAST(slot_at AS DATE)) - docked_bikes AS bikes_in_use
FROM (SELECT city, slot_at, count(*) AS stations, sum(free_bikes)::BIGINT AS docked_bikes
      FROM contributions GROUP BY ALL)"""

TRUCK_VISITS = f"""
SELECT {KEY}, free_bikes::BIGINT - lag(free_bikes) {_STATION_TIME_WINDOW} AS bikes_moved,
       coalesce(bikes_moved > 0 AND lag(free_bikes) {_STATION_TIME_WINDOW} = 0
                OR bikes_moved < 0 AND lag(empty_slots) {_STATION_TIME_WINDOW} = 0, false) AS relieved
FROM ({CORRECTED_READINGS}) WHERE free_bikes >= 0
QUALIFY reported_at <= lag(reported_at) {_STATION_TIME_WINDOW} + INTERVAL 60 MINUTE
    AND slots > 0 AND abs(bikes_moved) >= 5 AND abs(bikes_moved) >= slots / 3"""

BUSIEST_STATIONS = f"""
SELECT city, week_start,
       row_number() OVER (PARTITION BY city, week_start ORDER BY activity DESC, station_id)::INTEGER AS rank,
       station_id, activity,
       100 * activity / sum(activity) OVER (PARTITION BY city, week_start) AS percent_of_city
FROM (SELECT city, station_id, CAST(date_trunc('week', reported_at) AS DATE) AS week_start,
             sum(abs(change))::BIGINT AS activity
      FROM ({COUNT_CHANGES}) GROUP BY ALL)
WHERE activity > 0 QUALIFY rank <= 5"""

CITY_ACTIVITY_TREND = f"""
WITH daily AS (
    SELECT city, CAST(reported_at AS DATE) AS date, sum(greatest(-change, 0))::BIGINT AS rentals
    FROM ({COUNT_CHANGES}) GROUP BY ALL)
SELECT daily.*,
       (SELECT avg(rentals) FROM daily AS recent
        WHERE recent.city = daily.city AND daily.date - recent.date BETWEEN 0 AND 6) AS avg_7d,
       100 * (daily.rentals - earlier.rentals) / nullif(earlier.rentals, 0) AS week_change_percent
FROM daily LEFT JOIN daily AS earlier ON earlier.city = daily.city AND earlier.date = daily.date - 7"""

COUNTRY_ROLLUP = f"""
WITH countries AS (
    SELECT city, first(country ORDER BY fetched_at DESC, catalog_id DESC, position) AS listed
    FROM ({CATALOG_ENTRIES}) GROUP BY city)
SELECT ['day', 'city', 'country', 'all'][1 + grouping(country) + grouping(city) + grouping(date)] AS level,
       country, city, date, count(*) AS readings, count(DISTINCT station) AS stations,
       avg(free_bikes) AS avg_free_bikes, 100 * count(*) FILTER (free_bikes = 0) / count(*) AS percent_empty
FROM (SELECT *, coalesce(listed, 'unknown') AS country, CAST(reported_at AS DATE) AS date,
             (city, station_id) AS station
      FROM staged_readings LEFT JOIN countries USING (city))
GROUP BY ROLLUP (country, city, date) HAVING readings > 0"""

COMMUTER_FLOW_LOCAL = f"""
WITH steps AS (
    SELECT *, free_bikes::BIGINT - lag(free_bikes) OVER (
        PARTITION BY city, station_id, CAST(clock AS DATE)
        ORDER BY reported_at, ingestion_timestamp, free_bikes) AS change
    FROM (SELECT *, reported_at AT TIME ZONE 'Europe/Berlin' AS clock FROM staged_readings)
    WHERE free_bikes IS NOT NULL AND hour(clock) IN (7, 8, 9) QUALIFY change IS NOT NULL)
SELECT *, {FLOW_CATEGORY} AS flow_category FROM (
    SELECT city, station_id, count(DISTINCT CAST(clock AS DATE)) AS mornings,
           sum(greatest(-change, 0))::BIGINT AS total_morning_rentals,
           sum(greatest(change, 0))::BIGINT AS total_morning_returns
    FROM steps GROUP BY ALL)"""

ANOMALY_BACKTEST = """
SELECT city, station_id, date, count(*) AS scored, count(*) FILTER (score > 2 + 1e-9) AS flagged,
       max(score) AS max_z_score
FROM (SELECT *, if(min(free_bikes) OVER earlier = max(free_bikes) OVER earlier, 0,
                   abs(free_bikes - avg(free_bikes) OVER earlier)
                   / stddev_samp(free_bikes) OVER earlier) AS score
      FROM (SELECT *, CAST(reported_at AS DATE) AS date FROM staged_readings WHERE free_bikes IS NOT NULL)
      WINDOW earlier AS (PARTITION BY city, station_id, hour(reported_at) ORDER BY date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
      QUALIFY count(*) OVER earlier >= 2)
GROUP BY ALL"""

EBIKE_SHARE = f"""
SELECT city, CAST(reported_at AS DATE) AS date, count(*) AS readings, count(*) FILTER (reports) AS reporting,
       sum(if(reports, ebikes, 0))::BIGINT AS total_ebikes,
       sum(if(reports, free_bikes, 0))::BIGINT AS total_bikes,
       100 * total_ebikes / nullif(total_bikes, 0) AS percent_ebikes
FROM (SELECT *, {integer(json_field(parsed("extra"), "ebikes"))} AS ebikes,
             ebikes BETWEEN 0 AND free_bikes AS reports
      FROM ({LAKE_WITH_PARSED_REPORTED_AT}))
GROUP BY ALL"""

PAYMENT_COVERAGE = f"""
WITH latest AS (
    SELECT city, station_id, {parsed("extra")} AS more, count(*) OVER (PARTITION BY city) AS city_stations
    FROM (FROM stored_snapshots {qualify_last_row("city, station_id", "reported_at")})),
accepted AS (
    SELECT DISTINCT city, station_id, city_stations, lower(trim({string("item")}, ' ')) AS method,
           CAST({json_field("more", "payment_terminal")} AS VARCHAR) = 'true' AS terminal
    FROM (SELECT *, {unnest_json_array(json_field("more", "payment"))} FROM latest))
SELECT city, method, count(*) AS stations, count(*) FILTER (terminal) AS with_terminal,
       100 * count(*) / max(city_stations) AS percent_of_city
FROM accepted WHERE method != '' GROUP BY ALL"""
