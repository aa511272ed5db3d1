"""Operators for free-floating vehicles, which feed responses list alongside stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import great_circle_distance, has_valid_coordinates
from spokehouse.functions.times import parse_timestamp
from spokehouse.operators import feed
from spokehouse.operators.proximity import (
    flag_dense_locations,
    cluster_locations,
    find_knn_candidates,
    join_within_radius,
)
from spokehouse.operators.rows import (
    least_per_key,
    join_lookup,
    with_columns_evaluated_once,
)
from spokehouse.operators.timeline import Timeline
from spokehouse.schemas import COORDINATE_COLUMNS
from spokehouse.session import checkpoint_reliably, materialized

VEHICLE_KEY = ("network_id", "vehicle_id")
_REPORT_ORDER = ("payload_id", "position")


def _validate_vehicle_payloads(payloads: DataFrame) -> DataFrame:
    """Validate only payloads that may contain the ``vehicles`` key, even in Unicode-escaped form.

    Most networks list no vehicles, so the prefilter avoids parsing their bodies.
    """
    body = F.col("body")
    may_have_vehicles = (
        body.contains("vehicles") | body.contains(r"\u006") | body.contains(r"\u007")
    )
    return feed.validate_payloads(payloads.filter(may_have_vehicles))


def extract_observations(payloads: DataFrame) -> DataFrame:
    """Extract vehicles with valid coordinates and a parseable timestamp from valid responses."""
    vehicles = feed.explode_vehicles(_validate_vehicle_payloads(payloads)).filter(
        has_valid_coordinates()
    )
    return with_columns_evaluated_once(
        vehicles, {"seen_at": parse_timestamp("seen_at")}
    ).dropna(subset=["seen_at"])


def vehicle_moves(payloads: DataFrame, min_metres: float = 100) -> DataFrame:
    """Infer trips from consecutive observations, ignoring moves up to ``min_metres`` as GPS noise."""
    displacements = (
        Timeline.of(materialized(extract_observations(payloads)), VEHICLE_KEY)
        .apply(lambda df: least_per_key(df, [*VEHICLE_KEY, "seen_at"], _REPORT_ORDER))
        .walk(["seen_at"], previous=["seen_at", *COORDINATE_COLUMNS])
        .rows()
        .withColumn("metres", great_circle_distance("prev_"))
    )
    return displacements.filter(F.col("metres") > min_metres).selectExpr(
        *VEHICLE_KEY,
        "prev_seen_at AS left_at",
        "seen_at AS arrived_at",
        "kind",
        "prev_latitude AS from_latitude",
        "prev_longitude AS from_longitude",
        "latitude AS to_latitude",
        "longitude AS to_longitude",
        "metres",
    )


def stray_vehicles(payloads: DataFrame, radius_metres: float = 300) -> DataFrame:
    """Return vehicles farther than ``radius_metres`` from every station in the same response."""

    def build_locations_expr(array_col: str, kind_expr: str) -> str:
        return f"""transform({array_col}, (item, position) -> named_struct(
            'is_vehicle', {array_col == "vehicles"}, 'position', position, 'id', item.id, 'kind', {kind_expr},
            'latitude', try_cast(item.latitude AS DOUBLE),
            'longitude', try_cast(item.longitude AS DOUBLE)))"""

    locations_expr = f"concat({build_locations_expr('vehicles', 'item.kind')}, {build_locations_expr('stations', 'NULL')})"
    locations = materialized(
        _validate_vehicle_payloads(payloads)
        .filter("array_size(vehicles) > 0")
        .selectExpr("payload_id", "network_id", f"inline({locations_expr})")
        .filter(has_valid_coordinates())
        .selectExpr(
            "* EXCEPT (id, kind)",
            "IF(is_vehicle, CAST(id AS STRING), NULL) AS vehicle_id",
            "CAST(kind AS STRING) AS kind",
        )
    )
    join_key = ["payload_id", "position"]
    vehicles = locations.filter("is_vehicle")
    stations = locations.filter("NOT is_vehicle").select(*join_key, *COORDINATE_COLUMNS)
    distances = (
        find_knn_candidates(
            vehicles.select(*join_key, *COORDINATE_COLUMNS),
            stations,
            "payload_id",
            "position",
            count=1,
        )
        .groupBy(join_key)
        .agg(F.min("metres").alias("metres"))
    )
    return (
        vehicles.join(distances, join_key, "left")
        .filter(F.isnull("metres") | (F.col("metres") > radius_metres))
        .select(*join_key, *VEHICLE_KEY, "kind", "metres")
    )


def vehicle_hotspots(
    payloads: DataFrame, radius: float = 100, min_neighbors: int = 3
) -> DataFrame:
    """Cluster each network's vehicles by their latest location using DBSCAN."""
    observations = extract_observations(payloads).selectExpr(
        *VEHICLE_KEY,
        "-unix_micros(seen_at) AS age",
        *_REPORT_ORDER,
        *COORDINATE_COLUMNS,
    )
    latest = least_per_key(observations, VEHICLE_KEY, ["age", *_REPORT_ORDER])
    return detect_hotspots(
        latest.select(*VEHICLE_KEY, *COORDINATE_COLUMNS), radius, min_neighbors
    )


def detect_hotspots(
    vehicles: DataFrame, radius: float, min_neighbors: int
) -> DataFrame:
    """Assign each geolocated vehicle a DBSCAN role (``core``, ``border`` or ``noise``) and its hotspot id.

    Clustering runs on distinct locations, so a depot with any number of vehicles is a single row.
    """
    location_key = ["network_id", *COORDINATE_COLUMNS]
    vehicles = checkpoint_reliably(vehicles)
    locations = vehicles.groupBy(location_key).agg(
        F.count("*").alias("weight"), F.min("vehicle_id").alias("first_id")
    )
    flagged = checkpoint_reliably(
        flag_dense_locations(locations, "network_id", radius, min_neighbors + 1)
    )
    clustered = checkpoint_reliably(
        cluster_locations(flagged.filter("is_dense"), "network_id", radius)
    )
    hotspot_ids = clustered.groupBy("network_id", "cluster").agg(
        F.min("first_id").alias("hotspot_id")
    )
    core_points = join_lookup(clustered, hotspot_ids, ["network_id", "cluster"]).select(
        *location_key, "hotspot_id"
    )
    border_points = (
        join_within_radius(
            flagged.filter("NOT is_dense").select(location_key),
            core_points,
            "network_id",
            radius,
        )
        .groupBy(location_key)
        .agg(F.min("other_hotspot_id").alias("hotspot_id"))
    )
    roles = core_points.withColumn("role", F.lit("core")).unionByName(
        border_points.withColumn("role", F.lit("border"))
    )
    return join_lookup(vehicles, roles, location_key, "left").selectExpr(
        *VEHICLE_KEY, "coalesce(role, 'noise') AS role", "hotspot_id"
    )
