"""Plan bike transfers and truck routes from surplus stations to deficit stations."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import (
    AXES,
    EARTH_RADIUS,
    has_valid_coordinates,
    with_cartesian_coordinates,
)
from spokehouse.functions.kernels import greedy_transfers, plan_truck_route
from spokehouse.operators.components import connected_components
from spokehouse.operators.neighbors import get_latest_states
from spokehouse.operators.proximity import join_within_radius
from spokehouse.operators.rows import (
    least_per_key,
    join_lookup,
    max_narrow_rows,
    split_by_group_size,
)
from spokehouse.operators.timeline import Timeline
from spokehouse.schemas import COORDINATE_COLUMNS, STATION_KEY
from spokehouse.session import checkpoint_reliably, materialized, num_shuffle_partitions

_GIVER = ["city", "from_station_id"]
_TAKER = ["city", "to_station_id"]
_SITE = ["city", *COORDINATE_COLUMNS]
_PAIR = ["city", "from_station_id", "to_station_id"]
_NEAREST_FIRST = ("whole_metres", "from_station_id", "to_station_id")
_TRANSFERS = "city string, from_station_id string, to_station_id string, bikes bigint, metres double"
_TOURS = """city string, route bigint, stop int, station_id string, latitude double,
            longitude double, bikes bigint, load bigint, metres double"""

# Locations with more stations than this are matched in bulk instead of pairwise.
_CROWD_STATIONS = 32
_BIKES_PER_BUCKET = 256
# The initial search radius is chosen to cover about this many stations in the densest area.
_STATIONS_IN_REACH = 200
_SHORTEST_REACH = 10
# Maximum truckloads moved per haul route, and per station on a zone route.
_LOADS_PER_TOUR = 5


def compute_imbalances(staged: DataFrame) -> DataFrame:
    """Return stations that aren't half full, with a ``balance``: positive for surplus, negative for deficit."""
    return checkpoint_reliably(
        get_latest_states(staged)
        .where("slots > 0 AND free_bikes >= 0")
        .selectExpr(
            *STATION_KEY, *COORDINATE_COLUMNS, "free_bikes - slots DIV 2 AS balance"
        )
        .where("balance != 0")
    )


def rebalancing_plan(stations: DataFrame, radius: float = 1_000) -> DataFrame:
    """Plan transfers between the stations returned by ``compute_imbalances``.

    The result is equivalent to sequential greedy matching, nearest pair first. If stations are
    densely packed, the search radius grows in steps. This balances most stations before their
    many more distant candidate pairs have to be generated.
    """
    transfer_dfs, stations = _rebalance_colocated_stations(
        stations.where(has_valid_coordinates())
    )
    for search_radius in _get_radius_steps(stations, radius):
        candidates = _find_candidate_pairs(stations, search_radius + 0.5).where(
            F.col("whole_metres") <= search_radius
        )
        transfer_dfs.append(checkpoint_reliably(_allocate_transfers(candidates)))
        stations = _apply_transfers(stations, transfer_dfs[-1])
    return reduce(
        DataFrame.unionByName,
        transfer_dfs,
        _allocate_transfers(_find_candidate_pairs(stations, radius)),
    )


def _get_radius_steps(stations: DataFrame, radius: float) -> list[int]:
    """Return doubling search radii below ``radius``, in whole metres; empty unless an area is very dense."""
    cell_indices = [F.floor(F.col(axis) / radius) for axis in AXES]
    max_cell_count = (
        with_cartesian_coordinates(stations)
        .groupBy("city", *cell_indices)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    num_steps = math.ceil(math.log((max_cell_count or 1) / _STATIONS_IN_REACH, 4))
    radii = (int(radius / 2**exponent) for exponent in range(num_steps, 0, -1))
    return [
        search_radius for search_radius in radii if search_radius >= _SHORTEST_REACH
    ]


def _find_candidate_pairs(stations: DataFrame, radius: float) -> DataFrame:
    sources = stations.where("balance > 0")
    destinations = stations.where("balance < 0")
    return join_within_radius(sources, destinations, "city", radius).selectExpr(
        "city",
        "station_id AS from_station_id",
        "other_station_id AS to_station_id",
        "balance AS surplus",
        "-other_balance AS need",
        "metres",
        "round(metres) AS whole_metres",
    )


def _apply_transfers(stations: DataFrame, transfers: DataFrame) -> DataFrame:
    """Apply transfers to station balances and return the remaining imbalances."""
    loads_expr = (
        "stack(2, from_station_id, bikes, to_station_id, -bikes) AS (station_id, bikes)"
    )
    return _apply_loads(stations, transfers.selectExpr("city", loads_expr))


def _apply_loads(stations: DataFrame, loads: DataFrame) -> DataFrame:
    """Apply pickups (positive ``bikes``) and drop-offs (negative), and return the remaining imbalances."""
    net_pickups = loads.groupBy(*STATION_KEY).agg(F.sum("bikes").alias("taken"))
    updated = stations.join(net_pickups, list(STATION_KEY), "left")
    updated = updated.withColumn(
        "balance", F.expr("balance - coalesce(taken, 0)")
    ).drop("taken")
    return materialized(updated.where("balance != 0"))


def _allocate_transfers(candidates: DataFrame) -> DataFrame:
    """Greedily allocate bikes to candidate pairs, nearest first, limited by surplus and need.

    Cities that fit in memory are processed in a single task. Larger cities are split into
    connected components of the candidate graph, which can be processed independently.
    """
    small_city_pairs, large_city_pairs = split_by_group_size(
        checkpoint_reliably(candidates), "city"
    )
    transfer_dfs = [
        small_city_pairs.groupBy("city").applyInPandas(greedy_transfers, _TRANSFERS)
    ]
    if large_city_pairs is not None:
        pending = materialized(_with_connected_component(large_city_pairs))
        while not pending.isEmpty():
            transfer_dfs.append(materialized(_next_transfers(pending)))
            pending = materialized(_get_remaining_candidates(pending, transfer_dfs[-1]))
    return reduce(DataFrame.unionByName, transfer_dfs)


def _with_connected_component(candidates: DataFrame) -> DataFrame:
    """Add each pair's connected component ID as ``network``.

    Node IDs are hashes of station IDs; a collision would only merge two components.
    """
    edges = candidates.selectExpr(
        "*",
        "city AS group",
        "xxhash64(from_station_id) AS node",
        "xxhash64(to_station_id) AS other",
    )
    labelled = join_lookup(edges, connected_components(edges), ["group", "node"])
    return labelled.selectExpr(*candidates.columns, "component AS network")


def _next_transfers(waiting: DataFrame) -> DataFrame:
    """Allocate a task-sized batch of each component's nearest pairs, plus any later mutual nearest pairs.

    A pair that ranks first for both of its stations is independent of all other pairs. Allocating
    those shrinks most components quickly. Processing the batch in order bounds the iteration count
    even for a chain of ties, which has only one mutual nearest pair at a time.
    """
    component_key = ["city", "network"]
    ranked = materialized(
        Timeline.of(waiting, component_key).walk(_NEAREST_FIRST, numbered=True).rows()
    )
    is_in_batch = F.col("position") <= max_narrow_rows(waiting.sparkSession)
    batch_transfers = (
        ranked.where(is_in_batch)
        .groupBy(component_key)
        .applyInPandas(greedy_transfers, _TRANSFERS)
    )
    mutual_pairs = _find_mutual_nearest_pairs(ranked).where(~is_in_batch)
    return batch_transfers.unionByName(
        mutual_pairs.selectExpr(*_PAIR, "least(surplus, need) AS bikes", "metres")
    )


def _find_mutual_nearest_pairs(candidates: DataFrame) -> DataFrame:
    nearest_per_source = least_per_key(candidates, _GIVER, _NEAREST_FIRST)
    nearest_per_destination = least_per_key(
        candidates.select("city", *_NEAREST_FIRST), _TAKER, _NEAREST_FIRST
    )
    return nearest_per_source.join(nearest_per_destination, _PAIR, "left_semi")


def _get_remaining_candidates(candidates: DataFrame, transfers: DataFrame) -> DataFrame:
    for station_key, amount_column in ((_GIVER, "surplus"), (_TAKER, "need")):
        candidates = (
            join_lookup(
                candidates,
                transfers.groupBy(station_key).agg(F.sum("bikes").alias("bikes")),
                station_key,
                "left",
            )
            .withColumn(amount_column, F.expr(f"{amount_column} - coalesce(bikes, 0)"))
            .where(f"{amount_column} > 0")
            .drop("bikes")
        )
    return candidates


def _rebalance_colocated_stations(
    stations: DataFrame,
) -> tuple[list[DataFrame], DataFrame]:
    """Rebalance large groups of colocated stations, returning the transfers and remaining imbalances.

    Colocated pairs rank before all others, unless another location is less than half a metre away.
    """
    location_counts = stations.groupBy(_SITE).count()
    dense_locations = location_counts.where(F.col("count") > _CROWD_STATIONS).select(
        _SITE
    )
    if dense_locations.isEmpty():
        return [], stations
    zero_distance_pairs = join_within_radius(
        dense_locations, location_counts.select(_SITE), "city", radius=10
    ).where("round(metres) = 0")
    isolated_locations = checkpoint_reliably(
        zero_distance_pairs.groupBy(_SITE).count().where("count = 1")
    )
    transfers = checkpoint_reliably(
        _compute_colocated_transfers(
            join_lookup(stations, isolated_locations, _SITE, "left_semi")
        )
    )
    return [transfers], _apply_transfers(stations, transfers)


def _compute_colocated_transfers(stations: DataFrame) -> DataFrame:
    """Compute transfers between colocated stations with a range join on running totals.

    In station ID order, greedy matching assigns a location's n-th surplus bike to its n-th unit of
    deficit. Transfers are therefore the overlaps between cumulative surplus and deficit intervals,
    and no other pairs need to be generated.
    """
    amounts = stations.selectExpr("*", "balance > 0 AS gives", "abs(balance) AS amount")
    running_totals = (
        Timeline.of(amounts, [*_SITE, "gives"])
        .walk(["station_id"], running=["amount"])
        .rows()
    )
    intervals = running_totals.selectExpr(
        "*", "running_amount - amount AS low", "running_amount AS high"
    )
    buckets_expr = (
        f"sequence(low DIV {_BIKES_PER_BUCKET}, (high - 1) DIV {_BIKES_PER_BUCKET})"
    )

    def build_join_side(prefix: str, condition: str) -> DataFrame:
        prefixed_columns = [
            f"{column} AS {prefix}_{column}" for column in ("station_id", "low", "high")
        ]
        return intervals.where(condition).selectExpr(
            *_SITE, *prefixed_columns, f"explode({buckets_expr}) AS bucket"
        )

    return (
        build_join_side("from", "gives")
        .join(build_join_side("to", "NOT gives"), [*_SITE, "bucket"])
        .where(f"greatest(from_low, to_low) DIV {_BIKES_PER_BUCKET} = bucket")
        .selectExpr(
            *_PAIR,
            "least(from_high, to_high) - greatest(from_low, to_low) AS bikes",
            "0D AS metres",
        )
        .where("bikes > 0")
    )


def truck_routes(
    stations: DataFrame, capacity: int = 20, zone_stations: int = 40
) -> DataFrame:
    """Plan routes for trucks of ``capacity`` bikes that clear each city's entire surplus or deficit.

    Each city is partitioned into compact zones of at most ``zone_stations`` stations, first into
    strips from south to north and then from west to east. One truck rebalances each zone as far as
    possible. Remaining imbalances go to haul routes, which move a few truckloads and may cross zones.

    Each output row is a stop: ``bikes`` is the number picked up (negative for a drop-off), ``load``
    is the truck's load on departure, and ``metres`` is the straight-line distance from the previous
    stop. ``kind`` is ``zone`` or ``haul``. An unbalanced station with invalid coordinates, or at the
    placeholder (0, 0), gets one row of kind ``unreachable`` with no route.
    """
    has_location = (
        has_valid_coordinates() & F.expr("latitude != 0 OR longitude != 0")
    ).eqNullSafe(True)
    max_bikes = _LOADS_PER_TOUR * capacity
    zoned = checkpoint_reliably(
        _with_zone_numbers(_assign_zones(stations.where(has_location), zone_stations))
    )
    clamped = zoned.withColumn(
        "balance", F.expr(f"greatest(least(balance, {max_bikes}), -{max_bikes})")
    )
    zone_routes = checkpoint_reliably(_build_tours(clamped, capacity, "zone"))
    haul_routes = _build_tours(
        _split_into_routes(_apply_loads(zoned, zone_routes), max_bikes),
        capacity,
        "haul",
    )
    unreachable = stations.where(~has_location).selectExpr(
        *STATION_KEY, *COORDINATE_COLUMNS, "0L AS bikes", "'unreachable' AS kind"
    )
    return zone_routes.unionByName(haul_routes).unionByName(
        unreachable, allowMissingColumns=True
    )


def _build_tours(stations: DataFrame, capacity: int, kind: str) -> DataFrame:
    # Use a fixed partition count because route planning is expensive relative to its input size.
    return (
        with_cartesian_coordinates(
            stations.select(*STATION_KEY, *COORDINATE_COLUMNS, "route", "balance")
        )
        .repartition(num_shuffle_partitions(stations.sparkSession), "city", "route")
        .groupBy("city", "route")
        .applyInPandas(
            lambda stops: plan_truck_route(stops, capacity, EARTH_RADIUS), _TOURS
        )
        .withColumn("kind", F.lit(kind))
    )


def _with_zone_numbers(tiled: DataFrame) -> DataFrame:
    """Number each city's zones in serpentine order as ``route``, and add the zone count as ``zones``."""
    tiled = checkpoint_reliably(
        tiled.withColumn("tile", F.expr("IF(strip % 2 = 0, tile, -tile)"))
    )
    zone_key = ["city", "strip", "tile"]
    zone_numbers = Timeline.of(tiled.select(zone_key).distinct(), ["city"]).walk(
        ["strip", "tile"], numbered=True
    )
    return tiled.join(
        zone_numbers.rows().selectExpr(
            *zone_key, "position AS route", "length AS zones"
        ),
        zone_key,
    )


def _split_into_routes(stations: DataFrame, bikes: int) -> DataFrame:
    """Distribute the ``balance`` of zoned stations across routes that each move at most ``bikes``.

    Each city's surplus and deficit are accumulated separately in zone order. Both cumulative ranges
    are split into the same number of segments, and each haul takes the start of one segment from
    each. The smaller total is fully allocated, against the corresponding parts of the larger one.
    """
    amounts = stations.selectExpr("*", "balance > 0 AS gives", "abs(balance) AS amount")
    running_totals = Timeline.of(amounts, ["city", "gives"]).walk(
        ["route", "longitude", "station_id"], running=["amount"]
    )
    city_totals = stations.groupBy("city").agg(
        F.expr("sum(greatest(balance, 0)) AS surplus"),
        F.expr("sum(greatest(-balance, 0)) AS need"),
    )
    return (
        join_lookup(
            running_totals.rows(),
            city_totals.where("surplus > 0 AND need > 0"),
            ["city"],
        )
        .selectExpr(
            "*",
            "running_amount - amount AS low",
            f"ceil(least(surplus, need) / {bikes}) AS hauls",
        )
        .selectExpr(
            "*", f"greatest(IF(gives, surplus, need) DIV hauls, {bikes}) AS stretch"
        )
        .where("low DIV stretch < hauls")
        .selectExpr(
            "*", "least((running_amount - 1) DIV stretch, hauls - 1) AS last_haul"
        )
        .selectExpr("*", "explode(sequence(low DIV stretch, last_haul)) AS haul")
        .selectExpr(
            "*",
            f"least(running_amount, haul * stretch + {bikes}) - greatest(low, haul * stretch) AS share",
        )
        .where("share > 0")
        .selectExpr(
            *STATION_KEY,
            *COORDINATE_COLUMNS,
            "zones + haul + 1 AS route",
            "IF(gives, share, -share) AS balance",
        )
    )


def _assign_zones(stations: DataFrame, max_stations: int) -> DataFrame:
    """Add ``strip`` and ``tile`` to split each city into equal zones of at most ``max_stations`` stations."""

    def split_along_axis(
        rows: DataFrame,
        key: list[str],
        axis: str,
        num_buckets_expr: str,
        output_column: str,
    ) -> DataFrame:
        numbered = (
            Timeline.of(rows, key).walk([axis, "station_id"], numbered=True).rows()
        )
        return numbered.selectExpr(
            *rows.columns,
            f"(position - 1) * {num_buckets_expr} DIV length AS {output_column}",
        )

    strips = split_along_axis(
        stations,
        ["city"],
        "latitude",
        f"bigint(round(sqrt(ceil(length / {max_stations}))))",
        "strip",
    )
    return split_along_axis(
        strips, ["city", "strip"], "longitude", f"ceil(length / {max_stations})", "tile"
    )
