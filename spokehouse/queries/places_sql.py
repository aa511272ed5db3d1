"""DuckDB SQL for the geospatial queries expressible in SQL, using brute-force pairwise comparison."""

from spokehouse.queries.feed_sql import FEED_CTES, number, repaired
from spokehouse.queries.inputs_sql import qualify_last_row, instant, json_field, string

_ON_EARTH = "abs(latitude) <= 90 AND abs(longitude) <= 180"
_METRES = """2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * sin(radians(b.longitude - a.longitude) / 2) ** 2)))"""
_NEWEST = "reported_at, ingestion_timestamp, free_bikes, empty_slots, slots, latitude, longitude"
_PLACE = f"""{number(json_field("item", "latitude"))} AS latitude,
    {number(json_field("item", "longitude"))} AS longitude"""

_STATIONS = f"""
stations AS (FROM (FROM staged_readings {qualify_last_row("city, station_id", _NEWEST)}) WHERE {_ON_EARTH})"""

_SIGHTINGS = f"""{FEED_CTES},
vehicles AS (
    SELECT payload_id, position, network_id, {string(json_field("item", "id"))} AS vehicle_id,
           {string(json_field("item", "kind"))} AS kind, {_PLACE},
           {instant(repaired(string(json_field("item", "timestamp"))))} AS seen_at
    FROM listed_vehicles JOIN verdicts USING (payload_id) WHERE verdict = 'valid' AND {_ON_EARTH}),
sightings AS (
    SELECT *, row_number() OVER (PARTITION BY network_id, vehicle_id ORDER BY seen_at DESC) AS age
    FROM (FROM vehicles WHERE seen_at IS NOT NULL QUALIFY row_number() OVER (
              PARTITION BY network_id, vehicle_id, seen_at ORDER BY payload_id, position) = 1))"""

NEAREST_BIKE_STATION = f"""
WITH {_STATIONS}
SELECT city, a.station_id, row_number() OVER (
           PARTITION BY city, a.station_id ORDER BY round({_METRES}), b.station_id)::INTEGER AS rank,
       b.station_id AS other_station_id, b.free_bikes AS other_free_bikes, {_METRES} AS metres
FROM stations AS a JOIN stations AS b USING (city)
WHERE a.free_bikes = 0 AND b.free_bikes > 0 QUALIFY rank <= 3"""

NEIGHBOR_CORRELATION = f"""
WITH {_STATIONS},
series AS (
    SELECT city, station_id, date_trunc('hour', reported_at) AS clock, avg(free_bikes) AS bikes
    FROM staged_readings WHERE free_bikes IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT city, a.station_id, b.station_id AS other_station_id, {_METRES} AS metres
    FROM stations AS a JOIN stations AS b USING (city) WHERE a.station_id < b.station_id AND metres <= 500)
SELECT pairs.*, count(*) AS shared_hours,
       if(min(own.bikes) < max(own.bikes) AND min(other.bikes) < max(other.bikes),
          corr(own.bikes, other.bikes), NULL) AS correlation
FROM pairs JOIN series AS own USING (city, station_id)
JOIN series AS other
  ON other.city = pairs.city AND other.station_id = other_station_id AND other.clock = own.clock
GROUP BY ALL HAVING shared_hours >= 24"""

SERVICE_AREAS = f"""
WITH RECURSIVE {_STATIONS},
links AS (
    SELECT city, a.station_id, b.station_id AS next_id
    FROM stations AS a JOIN stations AS b USING (city) WHERE {_METRES} <= 400),
reached AS (
    SELECT city, station_id AS origin, station_id FROM links GROUP BY ALL HAVING station_id = min(next_id)
    UNION SELECT city, origin, next_id FROM reached JOIN links USING (city, station_id))
SELECT city, station_id, area_id, count(*) OVER area AS area_stations,
       coalesce(sum(free_bikes) OVER area, 0)::BIGINT AS area_bikes
FROM stations JOIN (SELECT city, station_id, min(origin) AS area_id FROM reached GROUP BY ALL) AS areas
USING (city, station_id)
WINDOW area AS (PARTITION BY city, area_id)"""

VEHICLE_MOVES = f"""
WITH {_SIGHTINGS}
SELECT network_id, vehicle_id, a.seen_at AS left_at, b.seen_at AS arrived_at, b.kind,
       a.latitude AS from_latitude, a.longitude AS from_longitude,
       b.latitude AS to_latitude, b.longitude AS to_longitude, {_METRES} AS metres
FROM sightings AS a JOIN sightings AS b USING (network_id, vehicle_id)
WHERE a.age = b.age + 1 AND metres > 100"""

STRAY_VEHICLES = f"""
WITH {_SIGHTINGS}
SELECT payload_id, position, network_id, vehicle_id, kind,
       min({_METRES}) FILTER (b.latitude IS NOT NULL) AS metres
FROM vehicles AS a
LEFT JOIN (SELECT payload_id, {_PLACE} FROM listed_stations WHERE {_ON_EARTH}) AS b USING (payload_id)
GROUP BY ALL HAVING metres IS NULL OR metres > 300"""

VEHICLE_HOTSPOTS = f"""
WITH RECURSIVE {_SIGHTINGS},
near AS (
    SELECT network_id, a.vehicle_id, b.vehicle_id AS next_id
    FROM sightings AS a JOIN sightings AS b USING (network_id, age) WHERE age = 1 AND {_METRES} <= 100),
judged AS (SELECT network_id, vehicle_id, count(*) > 3 AS is_core FROM near GROUP BY ALL),
from_cores AS (FROM near JOIN judged USING (network_id, vehicle_id) WHERE is_core),
reached AS (
    SELECT network_id, vehicle_id AS origin, vehicle_id FROM judged WHERE is_core
    UNION SELECT network_id, origin, next_id FROM reached JOIN from_cores USING (network_id, vehicle_id))
SELECT network_id, vehicle_id, if(is_core, 'core', if(count(origin) > 0, 'border', 'noise')) AS role,
       min(origin) AS hotspot_id
FROM judged LEFT JOIN reached USING (network_id, vehicle_id) GROUP BY network_id, vehicle_id, is_core"""
