"""DuckDB SQL for staging loads and warehouse runs."""

from spokehouse.queries.inputs_sql import (
    KEY,
    LAKE_WITH_PARSED_REPORTED_AT,
    STAGING_COLUMNS,
    STORE_COLUMNS,
    TYPED_LAKE,
    instant,
)
from spokehouse.queries.marts_sql import STATION_VELOCITY, control_totals
from spokehouse.queries.streams_sql import STREAM_INGEST

LAKE_SCAN = f"""
SELECT folder, CAST({instant("reported_at")} AS DATE) AS reading_date, count(*) AS row_count,
       count(DISTINCT (city, station_id)) AS stations, count(extra) AS with_extra
FROM lake_rows GROUP BY ALL"""

STORE_OFFLOAD = f"""
WITH old AS (SELECT {STORE_COLUMNS} FROM stored_snapshots WHERE reported_at < '2025-04-03'),
tagged AS (
    SELECT city, reported_at, if(reported_at < '2025-04-03', 'old', 'young') AS tag FROM stored_snapshots
    UNION ALL SELECT city, reported_at, 'missing' FROM (FROM old EXCEPT SELECT {STORE_COLUMNS} FROM ({TYPED_LAKE}))
    UNION ALL SELECT city, reported_at, 'lake' FROM ({LAKE_WITH_PARSED_REPORTED_AT}))
SELECT city, reported_at::DATE AS date, count(*) FILTER (tag = 'old') AS removed,
       count(*) FILTER (tag = 'missing') AS backfilled, count(*) FILTER (tag = 'young') AS in_store,
       count(*) FILTER (tag IN ('missing', 'lake')) AS in_lake
FROM tagged GROUP BY ALL HAVING removed + in_store > 0"""

STAGED_LAKE = f"SELECT {STAGING_COLUMNS} FROM ({TYPED_LAKE})"


def _append_newer_rows(table: str, condition: str = "true") -> str:
    return f"""
    SELECT {STAGING_COLUMNS} FROM {table} UNION ALL {STAGED_LAKE}
    WHERE {condition} AND coalesce(reported_at > (SELECT max(reported_at) FROM {table}), true)"""


STAGE_INCREMENTAL = f"""
WITH first_load AS ({_append_newer_rows("staged_readings", "folder <= '2025/04/01'")})
{_append_newer_rows("first_load")}"""

STAGE_UPSERT = f"""
WITH incoming AS ({STAGED_LAKE})
SELECT {STAGING_COLUMNS} FROM staged_readings ANTI JOIN incoming USING (station_id, reported_at)
UNION ALL FROM incoming"""

VELOCITY_INCREMENTAL = f"""
WITH readings AS (
    SELECT {STAGING_COLUMNS} FROM staged_readings
    UNION ALL FROM ({STAGED_LAKE}) AS incoming ANTI JOIN staged_readings USING ({KEY}))
{STATION_VELOCITY.replace("staged_readings", "readings")}"""

STAGING_CONTROL_TOTALS = control_totals("FROM staged_readings", "2025-03-31")
WAREHOUSE_REFRESH = control_totals(_append_newer_rows("staged_readings"), "2025-04-03")
FEED_TO_MARTS = control_totals(
    f"SELECT {STAGING_COLUMNS} FROM ({STREAM_INGEST})", "2025-04-07"
)
