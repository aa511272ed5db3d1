"""DuckDB SQL for the marts."""

from spokehouse.queries.inputs_sql import STATUS, asc_nulls_first, qualify_last_row

_TODAY = "2025-03-31"
_ORDER = """reported_at, ingestion_timestamp, city, free_bikes, empty_slots, slots, name,
    latitude, longitude"""

FLOW_CATEGORY = """CASE
    WHEN 2 * total_morning_rentals > 3 * total_morning_returns THEN 'Morning Source (Residential)'
    WHEN 2 * total_morning_returns > 3 * total_morning_rentals THEN 'Morning Sink (Commercial)'
    ELSE 'Neutral' END"""


def _bike_deltas(partition: str, condition: str = "true") -> str:
    return f"""
    SELECT *, greatest(CAST(prev_free_bikes AS BIGINT) - free_bikes, 0) AS rentals,
              greatest(CAST(free_bikes AS BIGINT) - prev_free_bikes, 0) AS "returns"
    FROM (SELECT *, lag(free_bikes) OVER in_order AS prev_free_bikes
          FROM staged_readings WHERE {condition}
          WINDOW in_order AS (PARTITION BY {partition} ORDER BY {asc_nulls_first(_ORDER)})
          QUALIFY prev_free_bikes IS NOT NULL)"""


def _rebalancing_needs(today: str) -> str:
    return f"""
    SELECT station_id, name, city, latitude, longitude, count(*) AS total_snapshots,
           count(*) FILTER (free_bikes = 0) AS empty_snapshots,
           count(*) FILTER (empty_slots = 0) AS full_snapshots,
           100 * empty_snapshots / total_snapshots AS percent_empty,
           100 * full_snapshots / total_snapshots AS percent_full
    FROM staged_readings WHERE CAST(reported_at AS DATE) >= DATE '{today}' - 7 GROUP BY ALL"""


def _baseline(today: str) -> str:
    return f"""
    SELECT station_id, hour(reported_at) AS hour_of_day, count(free_bikes) AS readings,
           avg(free_bikes) AS avg_bikes, stddev_samp(free_bikes) AS stddev_bikes
    FROM staged_readings WHERE CAST(reported_at AS DATE) < DATE '{today}' GROUP BY ALL"""


def _anomalies(today: str) -> str:
    return f"""
    SELECT station_id, name, city, free_bikes AS current_bikes, avg_bikes AS historical_avg_for_hour,
           stddev_bikes, abs(free_bikes - avg_bikes) / nullif(stddev_bikes, 0) AS z_score
    FROM ({STATION_HEALTH_LATEST}) AS latest JOIN ({_baseline(today)}) AS usual USING (station_id)
    WHERE hour_of_day = hour(last_updated) AND z_score > 2 + 1e-9"""


DAILY_CITY_METRICS = """
SELECT city, date_trunc('day', reported_at) AS date, count(DISTINCT station_id) AS total_stations,
       avg(free_bikes) AS avg_free_bikes, avg(empty_slots) AS avg_empty_slots,
       max(free_bikes) AS max_free_bikes
FROM staged_readings GROUP BY ALL"""

CITY_HOURLY_TRENDS = """
SELECT city, dayofweek(reported_at) AS day_of_week, hour(reported_at) AS hour_of_day,
       avg(free_bikes) AS avg_free_bikes, avg(empty_slots) AS avg_empty_slots
FROM staged_readings GROUP BY ALL"""

STATION_HEALTH_LATEST = f"""
SELECT * EXCLUDE (reported_at, ingestion_timestamp), reported_at AS last_updated, {STATUS} AS status
FROM staged_readings {qualify_last_row("station_id", _ORDER)}"""

STATION_DELTAS = f"""
SELECT station_id, city, reported_at, free_bikes, prev_free_bikes, rentals, "returns"
FROM ({_bike_deltas("station_id")})"""

STATION_VELOCITY = f"""
SELECT station_id, name, city, date_trunc('day', reported_at) AS date,
       sum(rentals)::BIGINT AS estimated_rentals, sum("returns")::BIGINT AS estimated_returns,
       sum(rentals + "returns")::BIGINT AS total_velocity
FROM ({_bike_deltas("station_id")}) GROUP BY ALL"""

COMMUTER_FLOW = f"""
SELECT *, {FLOW_CATEGORY} AS flow_category FROM (
    SELECT station_id, name, city, latitude, longitude, sum(rentals)::BIGINT AS total_morning_rentals,
           sum("returns")::BIGINT AS total_morning_returns
    FROM ({_bike_deltas("station_id, CAST(reported_at AS DATE)", "hour(reported_at) IN (7, 8, 9)")})
    GROUP BY ALL)"""

STATION_PERSONAS = f"""
SELECT station_id, name, city, work / workdays AS avg_weekday_activity,
       rest / rest_days AS avg_weekend_activity,
       CASE WHEN 2 * rest * workdays > 3 * work * rest_days THEN 'Tourist/Recreational'
            WHEN 2 * work * rest_days > 3 * rest * workdays THEN 'Commuter'
            ELSE 'Balanced' END AS persona
FROM (SELECT station_id, name, city,
             coalesce(sum(total_velocity) FILTER (isodow(date) < 6), 0) AS work,
             coalesce(sum(total_velocity) FILTER (isodow(date) >= 6), 0) AS rest,
             greatest(count(*) FILTER (isodow(date) < 6), 1) AS workdays,
             greatest(count(*) FILTER (isodow(date) >= 6), 1) AS rest_days
      FROM ({STATION_VELOCITY}) GROUP BY ALL)"""

FLEET_SIZE_DAILY = f"""
SELECT city, date_trunc('day', reported_at) AS date, sum(slots)::BIGINT AS total_city_fleet_capacity,
       count(*) AS active_stations
FROM (FROM staged_readings {qualify_last_row("city, station_id, CAST(reported_at AS DATE)", "slots")})
GROUP BY ALL"""

NEIGHBORHOOD_DENSITY = f"""
SELECT city, round(latitude * 100) / 100 + 0 AS grid_lat, round(longitude * 100) / 100 + 0 AS grid_lon,
       count(*) AS total_stations, sum(free_bikes)::BIGINT AS current_free_bikes,
       sum(slots)::BIGINT AS current_capacity,
       100 * current_free_bikes / nullif(current_capacity, 0) AS percent_bikes_available
FROM ({STATION_HEALTH_LATEST}) GROUP BY ALL"""

REBALANCING_NEEDS = _rebalancing_needs(_TODAY)
HOURLY_BASELINE = _baseline(_TODAY)
STATION_ANOMALIES = _anomalies(_TODAY)

_SAME_STATION = " AND ".join(
    f"mart.{name} IS NOT DISTINCT FROM health.{name}"
    for name in ("station_id", "name", "city", "latitude", "longitude")
)

STATION_SCORECARD = f"""
SELECT health.station_id, health.name, health.city, last_updated, status, persona, flow_category,
       percent_empty, percent_full, z_score
FROM ({STATION_HEALTH_LATEST}) AS health
LEFT JOIN ({STATION_PERSONAS}) AS personas USING (station_id, name, city)
LEFT JOIN ({STATION_ANOMALIES}) AS anomalies USING (station_id)
LEFT JOIN ({COMMUTER_FLOW}) AS flow ON {_SAME_STATION.replace("mart.", "flow.")}
LEFT JOIN ({REBALANCING_NEEDS}) AS needs ON {_SAME_STATION.replace("mart.", "needs.")}"""


def control_totals(readings_sql: str, today: str) -> str:
    """Build a query for each mart's row count and control total, using ``readings_sql`` as the source."""
    marts = {
        "daily_city_metrics": (DAILY_CITY_METRICS, "total_stations"),
        "city_hourly_trends": (CITY_HOURLY_TRENDS, "avg_free_bikes"),
        "station_health_latest": (STATION_HEALTH_LATEST, "free_bikes"),
        "station_velocity": (STATION_VELOCITY, "total_velocity"),
        "commuter_flow": (COMMUTER_FLOW, "total_morning_rentals"),
        "station_personas": (STATION_PERSONAS, "avg_weekday_activity"),
        "rebalancing_needs": (_rebalancing_needs(today), "empty_snapshots"),
        "fleet_size_daily": (FLEET_SIZE_DAILY, "total_city_fleet_capacity"),
        "neighborhood_density": (NEIGHBORHOOD_DENSITY, "current_capacity"),
        "station_anomalies": (_anomalies(today), "z_score"),
    }
    totals_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS mart, count(*) AS row_count, coalesce(sum({column}), 0)::DOUBLE AS total
            FROM ({sql.replace("staged_readings", "readings")})"""
        for name, (sql, column) in marts.items()
    )
    return f"WITH readings AS MATERIALIZED ({readings_sql}) {totals_sql}"
