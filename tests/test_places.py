"""Tests for spatial operators against brute force, using synthetic dense clusters, polar points and outliers."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spokehouse.operators import proximity, rebalancing, trips
from spokehouse.operators.components import connected_components
from spokehouse.operators.rows import max_narrow_rows
from spokehouse.queries import places as queries
from spokehouse.queries import places_sql
from spokehouse.schemas import STAGING_SCHEMA
from spokehouse.session import MAX_GROUP_ROWS_SETTING
from tests import odd_tables
from tests.builders import body, make_df, payload, reading, station, vehicle
from tests.comparing import assert_same_rows, to_records, run_sql, to_sorted_tuples

SITES_SCHEMA = (
    "city string, station_id string, latitude double, longitude double, balance bigint"
)


def metres(a: dict, b: dict) -> float:
    half_dlat, half_dlon = (
        math.radians(b[name] - a[name]) / 2 for name in ("latitude", "longitude")
    )
    cos_product = math.cos(math.radians(a["latitude"])) * math.cos(
        math.radians(b["latitude"])
    )
    return (
        2
        * 6_371_000
        * math.asin(
            math.sqrt(math.sin(half_dlat) ** 2 + cos_product * math.sin(half_dlon) ** 2)
        )
    )


def find_pairs_within_radius(
    left: list[dict], right: list[dict], radius: float
) -> list[tuple[dict, dict]]:
    return [
        (a, b)
        for a in left
        for b in right
        if a["city"] == b["city"] and metres(a, b) <= radius
    ]


@pytest.fixture(scope="module")
def sites():
    rng = random.Random(5)
    points = [("town", rng.gauss(50, 0.015), rng.gauss(8, 0.02)) for _ in range(250)]
    points += [
        ("town", rng.gauss(50.01, 0.0003), rng.gauss(8, 0.0003)) for _ in range(110)
    ]
    points += [("town", 0.0, 0.0)] * 50 + [
        ("town", 0.001, 0.0),
        ("town", -50.0, -172.0),
    ]
    points += [("depot", 10.0, 10.0)] * 40 + [("depot", 10.000001, 10.0)] * 3
    points += [
        ("pole", 90 - rng.random() / 100, rng.uniform(-180, 180)) for _ in range(15)
    ]
    for sign in [-1, 1] * 8:
        points.append(
            ("date line", rng.gauss(0, 0.002), sign * (180 - rng.random() / 200))
        )
    rng.shuffle(points)
    columns = ("station_id", "city", "latitude", "longitude", "balance")
    return [
        dict(zip(columns, (str(i), *point, rng.choice([-9, -4, -1, 2, 3, 10]))))
        for i, point in enumerate(points)
    ]


@pytest.fixture(scope="module")
def mapped(sites, tmp_path_factory):
    """Write the sites as staged readings and as one feed payload listing all as vehicles and a third as stations."""
    staged_rows = [
        reading(free_bikes=max(site["balance"] + 4, 0)) | site for site in sites
    ]
    points = [
        {"id": s["station_id"], "latitude": s["latitude"], "longitude": s["longitude"]}
        for s in sites
    ]
    response_body = body(
        *(station(**point) for point in points[::3]),
        vehicles=[vehicle(**point) for point in points],
    )
    tables = {
        "staged_readings": staged_rows,
        "feed_payloads": [payload(1, response_body)],
    }
    return odd_tables.write(tables, tmp_path_factory.mktemp("mapped"))


@pytest.mark.parametrize(
    "name",
    ["nearest_bike_station", "service_areas", "stray_vehicles", "vehicle_hotspots"],
)
def test_spatial_queries_match_brute_force_sql(spark, mapped, name):
    expected = run_sql(getattr(places_sql, name.upper()), mapped)
    assert_same_rows(getattr(queries, name)(spark, mapped), expected)


@pytest.mark.parametrize("radius", [10, 500, 20_000])
def test_join_within_radius_matches_brute_force(spark, sites, radius):
    df = make_df(spark, SITES_SCHEMA, sites)
    actual = to_sorted_tuples(
        proximity.join_within_radius(df, df, "city", radius),
        "station_id",
        "other_station_id",
    )
    assert actual == sorted(
        (a["station_id"], b["station_id"])
        for a, b in find_pairs_within_radius(sites, sites, radius)
    )


def test_knn_search_prunes_most_candidates(spark):
    grid_df = spark.range(10_000).selectExpr(
        "'town' AS city",
        "id",
        "50 + id % 100 / 1000 AS latitude",
        "8 + (id DIV 100) / 1000 AS longitude",
    )
    assert (
        proximity.find_knn_candidates(grid_df, grid_df, "city", "id", count=3).count()
        < 500 * 10_000
    )


def test_long_path_with_random_node_ids_forms_one_component(crowded_spark):
    nodes = random.Random(2).sample(range(1_000), 60)
    edges = [
        {"group": "chain", "node": a, "other": b} for a, b in zip(nodes, nodes[1:])
    ]
    edges.append({"group": "apart", "node": max(nodes), "other": 2**62})
    components_df = connected_components(
        make_df(crowded_spark, "group string, node bigint, other bigint", edges)
    )
    sizes = Counter(to_sorted_tuples(components_df, "group", "component"))
    assert sizes == {("chain", min(nodes)): 60, ("apart", max(nodes)): 2}


def _reference_rebalancing(sites: list[dict]) -> list[dict]:
    remaining = {site["station_id"]: abs(site["balance"]) for site in sites}
    surplus_sites, deficit_sites = (
        [site for site in sites if site["balance"] * sign > 0] for sign in (1, -1)
    )
    transfers = []
    for a, b in sorted(
        find_pairs_within_radius(surplus_sites, deficit_sites, 1_000),
        key=lambda pair: (
            math.floor(metres(*pair) + 0.5),
            pair[0]["station_id"],
            pair[1]["station_id"],
        ),
    ):
        bikes = min(remaining[a["station_id"]], remaining[b["station_id"]])
        if bikes:
            remaining[a["station_id"]] -= bikes
            remaining[b["station_id"]] -= bikes
            endpoints = {
                "from_station_id": a["station_id"],
                "to_station_id": b["station_id"],
            }
            transfers.append(
                {"city": a["city"], **endpoints, "bikes": bikes, "metres": metres(a, b)}
            )
    return transfers


@pytest.mark.parametrize("group_rows", [50_000, 20])
def test_rebalancing_plan_matches_greedy_reference(spark, sites, group_rows):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, group_rows)
    assert_same_rows(
        rebalancing.rebalancing_plan(make_df(session, SITES_SCHEMA, sites)),
        _reference_rebalancing(sites),
    )


def test_rebalancing_dense_area_with_expanding_radius_matches_reference(spark):
    rng = random.Random(8)
    dense_sites = [
        {
            "city": "fair",
            "station_id": str(i),
            "latitude": rng.gauss(50 + i % 2 / 200, 0.002),
            "longitude": rng.gauss(8, 0.002),
            "balance": rng.randint(1, 9) * (-1) ** i,
        }
        for i in range(900)
    ]
    stations_df = make_df(spark, SITES_SCHEMA, dense_sites)
    assert rebalancing._get_radius_steps(stations_df, 1_000)
    assert_same_rows(
        rebalancing.rebalancing_plan(stations_df), _reference_rebalancing(dense_sites)
    )


def test_trip_estimates_match_iterative_proportional_fitting(either_spark, sites):
    rng, rows, stations = random.Random(4), [], []
    for site in sites[:120]:
        initial_bikes = 20
        rentals = rng.choice([0, 3, 11])
        returns = rng.choice([0, 2, 7])
        counts = [
            initial_bikes,
            initial_bikes - rentals,
            None,
            initial_bikes - rentals + returns,
        ]
        rows += [
            reading(time=f"2025-04-01 0{hour}:00", free_bikes=n) | site
            for hour, n in enumerate(counts)
        ]
        stations.append(site | {"rentals": rentals, "returns": returns})
    nearby_pairs = find_pairs_within_radius(stations, stations, 1_500)
    pairs = [
        (a, b) for a, b in nearby_pairs if a != b and a["rentals"] and b["returns"]
    ]
    flows = [math.exp(-metres(a, b) / 1_000) for a, b in pairs]
    for side, marginal in [(1, "returns"), (0, "rentals")] * 20:
        sums = defaultdict(float)
        for pair, flow in zip(pairs, flows):
            sums[pair[side]["station_id"]] += flow
        flows = [
            flow * pair[side][marginal] / sums[pair[side]["station_id"]]
            for pair, flow in zip(pairs, flows)
        ]
    columns = ("city", "from_station_id", "to_station_id", "metres", "trips")
    expected = [
        dict(
            zip(
                columns,
                (a["city"], a["station_id"], b["station_id"], metres(a, b), flow),
            )
        )
        for (a, b), flow in zip(pairs, flows)
    ]
    assert_same_rows(
        trips.estimate_trips(make_df(either_spark, STAGING_SCHEMA, rows)), expected
    )


def _make_collinear_sites(balances: list[int], spacing: float = 0.001) -> list[dict]:
    base_site = {"city": "town", "latitude": 50.0}
    return [
        base_site
        | {"station_id": f"{i:04d}", "longitude": 8 + i * spacing, "balance": balance}
        for i, balance in enumerate(balances)
    ]


def test_chain_of_equidistant_pairs_takes_one_iteration_per_batch(
    crowded_spark, monkeypatch
):
    collinear_sites = _make_collinear_sites([3, -4, 5, -4] * 60, spacing=0.01)
    original_next_transfers = rebalancing._next_transfers
    pending_counts = []

    def next_transfers_spy(pending_df):
        pending_counts.append(pending_df.count())
        return original_next_transfers(pending_df)

    monkeypatch.setattr(rebalancing, "_next_transfers", next_transfers_spy)
    plan_df = rebalancing.rebalancing_plan(
        make_df(crowded_spark, SITES_SCHEMA, collinear_sites)
    )
    assert_same_rows(plan_df, _reference_rebalancing(collinear_sites))
    assert (pending_counts[0], len(pending_counts)) == (
        239,
        math.ceil(239 / max_narrow_rows(crowded_spark)),
    )


def test_dense_clusters_just_outside_radius_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    """Use two diagonal strips of 25,000 points, 100 m long and 501 m apart, with bounding boxes within 500 m."""
    along_expr = "(id DIV 2) / 250"
    across_expr = "id % 2 * 503 + pmod(hash(id), 2000) / 1000"
    points_df = spark.range(50_000).selectExpr(
        "'town' AS group",
        f"1 + degrees(({along_expr} + {across_expr}) / sqrt(2) / 6371000) AS latitude",
        f"1 + degrees(({along_expr} - ({across_expr})) / sqrt(2) / 6371000) AS longitude",
    )
    original_probes = proximity._probes
    comparison_counts = []

    def probes_spy(candidates_df, members_df, radius):
        sizes_df = (
            members_df.groupBy("node", "part")
            .count()
            .toDF("other_node", "other_part", "count")
        )
        probes_df = original_probes(candidates_df, members_df, radius)
        comparison_counts.append(
            probes_df.join(sizes_df, ["other_node", "other_part"])
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )
        return probes_df

    monkeypatch.setattr(proximity, "_probes", probes_spy)
    clustered_df = proximity.cluster_locations(points_df, "group", 500)
    assert to_sorted_tuples(clustered_df.groupBy("cluster").count(), "count") == [
        (25_000,),
        (25_000,),
    ]
    assert sum(comparison_counts) < 0.1 * 25_000**2


def _check_tours(spark, sites: list[dict], capacity: int) -> None:
    stops = to_records(
        rebalancing.truck_routes(
            make_df(spark, SITES_SCHEMA, sites), capacity, zone_stations=30
        )
    )
    unreachable = {
        stop["station_id"] for stop in stops if stop["kind"] == "unreachable"
    }
    assert unreachable == {
        site["station_id"]
        for site in sites
        if not (site["latitude"] or site["longitude"])
    }
    routes = defaultdict(list)
    moved = Counter()
    surplus = Counter()
    deficit = Counter()
    loaded = Counter()
    for stop in sorted(
        (stop for stop in stops if stop["route"]), key=lambda stop: stop["stop"]
    ):
        routes[stop["city"], stop["route"]].append(stop)
        moved[stop["station_id"]] += stop["bikes"]
        loaded[stop["city"]] += max(stop["bikes"], 0)
    for route in routes.values():
        assert [stop["stop"] for stop in route] == list(range(1, len(route) + 1))
        assert len({stop["station_id"] for stop in route}) <= (
            30 if route[0]["kind"] == "zone" else 10 * capacity
        )
        assert (route[0]["load"], route[-1]["load"]) == (route[0]["bikes"], 0)
        for prev_stop, stop in zip(route, route[1:]):
            assert 0 <= stop["load"] == prev_stop["load"] + stop["bikes"] <= capacity
            assert stop["metres"] == pytest.approx(metres(prev_stop, stop), abs=0.01)
    for site in (site for site in sites if site["station_id"] not in unreachable):
        assert 0 <= moved[site["station_id"]] / site["balance"] <= 1
        (surplus if site["balance"] > 0 else deficit)[site["city"]] += abs(
            site["balance"]
        )
    assert loaded == surplus & deficit


def test_routes_respect_truck_capacity_and_station_balances(either_spark, sites):
    null_coords_site = sites[0] | {
        "station_id": "unplaced",
        "latitude": None,
        "longitude": None,
    }
    _check_tours(either_spark, [*sites, null_coords_site], capacity=8)


@pytest.mark.parametrize(
    "balances",
    [[5] * 21 + [-5] * 21, [7] * 2_000 + [-4] * 2_000, [2_001] + [-30] * 70],
    ids=["street", "split city", "depot"],
)
def test_routes_move_maximum_bikes_regardless_of_distribution(spark, balances):
    _check_tours(spark, _make_collinear_sites(balances), capacity=20)


def test_route_visits_collinear_stations_without_backtracking(spark):
    stations_df = spark.range(10).selectExpr(
        "'town' AS city",
        "CAST(id AS STRING) AS station_id",
        "50 + id / 1000 AS latitude",
        "8D AS longitude",
    )
    route_df = rebalancing.truck_routes(
        stations_df.withColumn("balance", F.expr("IF(station_id % 2 = 0, 5L, -5L)"))
    )
    assert to_sorted_tuples(route_df, "stop", "station_id") == [
        (i + 1, str(i)) for i in range(10)
    ]
