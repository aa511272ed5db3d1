"""DuckDB SQL for the deterministic parts of the models: input features and ground truth for evaluation."""

from spokehouse.queries.inputs_sql import CORRECTED_READINGS, COUNT_CHANGES, KEY

_DAY = "DATE '2025-03-31'"

STATION_PROFILES = f"""
SELECT city, station_id, sum(readings)::BIGINT AS readings,
       {", ".join(f"max(fill) FILTER (block = {n}) - avg(fill) AS block_{n}" for n in range(12))}
FROM (SELECT city, station_id, hour(reported_at) // 2 AS block, count(*) AS readings,
             avg(least(free_bikes / slots, 1)) AS fill
      FROM staged_readings WHERE slots > 0 AND free_bikes >= 0 GROUP BY ALL)
GROUP BY city, station_id HAVING count(*) = 12"""

FORECAST_OUTCOMES = f"""
SELECT city, station_id, date_trunc('hour', reported_at) AS hour_start, avg(free_bikes) AS actual, baseline
FROM staged_readings
JOIN (SELECT city, station_id, avg(free_bikes) AS baseline FROM staged_readings
      WHERE free_bikes >= 0 AND CAST(reported_at AS DATE) < {_DAY} GROUP BY ALL) AS earlier
USING (city, station_id)
WHERE free_bikes >= 0 AND CAST(reported_at AS DATE) = {_DAY} GROUP BY ALL"""

STOCKOUT_OUTCOMES = f"""
SELECT {KEY}, coalesce(bool_or(free_bikes = 0) OVER ahead, false) AS ran_empty
FROM ({CORRECTED_READINGS})
WINDOW ahead AS (PARTITION BY city, station_id ORDER BY epoch_us(reported_at)
                 RANGE BETWEEN 1 FOLLOWING AND 7200000000 FOLLOWING)
QUALIFY count(*) OVER ahead > 0 AND free_bikes > 0 AND CAST(reported_at AS DATE) >= {_DAY}"""

DAILY_ACTIVITY = f"""
SELECT city, station_id,
       sum(abs(change)) / ((epoch_us(max(reported_at)) - epoch_us(min(reported_at))) / 864e8) AS actual
FROM ({COUNT_CHANGES}) GROUP BY ALL HAVING max(reported_at) >= min(reported_at) + INTERVAL 24 HOUR"""
