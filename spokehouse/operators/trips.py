"""Estimate station-to-station trips with a gravity model, since the feed has no trip records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import has_valid_coordinates
from spokehouse.functions.kernels import fit_trip_matrix
from spokehouse.operators.activity import COUNT_ORDER
from spokehouse.operators.marts import with_bike_changes
from spokehouse.operators.proximity import join_within_radius
from spokehouse.operators.rows import split_by_group_size
from spokehouse.operators.timeline import Timeline
from spokehouse.schemas import COORDINATE_COLUMNS, STATION_KEY
from spokehouse.session import cached, checkpoint_reliably, materialized

_ORIGIN = ["city", "from_station_id"]
_DESTINATION = ["city", "to_station_id"]
_FLOWS_SCHEMA = "city string, from_station_id string, to_station_id string, metres double, trips double"


def estimate_trips(
    staged: DataFrame,
    radius: float = 1_500,
    decay_metres: float = 1_000,
    iterations: int = 20,
) -> DataFrame:
    """Distribute each station's rentals across the stations within ``radius`` that had returns.

    Trips are initialized to ``exp(-metres / decay_metres)`` and scaled alternately to match returns
    and rentals (iterative proportional fitting). Cities whose station pairs fit in one task use
    ``applyInPandas``; larger ones use distributed joins.
    """
    stations = checkpoint_reliably(_compute_station_totals(staged))
    origins = stations.where("rentals > 0")
    destinations = stations.where("returns > 0")
    pairs = materialized(
        join_within_radius(origins, destinations, "city", radius)
        .where("station_id != other_station_id")
        .selectExpr(
            "city",
            "station_id AS from_station_id",
            "other_station_id AS to_station_id",
            "metres",
            f"exp(-metres / {decay_metres}) AS trips",
            "rentals",
            "other_returns AS returns",
        )
    )
    small_groups, large_groups = split_by_group_size(pairs, "city")
    flows = small_groups.groupBy("city").applyInPandas(
        lambda pdf: fit_trip_matrix(pdf, iterations), _FLOWS_SCHEMA
    )
    return (
        flows
        if large_groups is None
        else flows.unionByName(_fit_by_joins(large_groups, iterations))
    )


def _compute_station_totals(staged: DataFrame) -> DataFrame:
    order_cols = [*COUNT_ORDER, *COORDINATE_COLUMNS]
    valid_readings = staged.where("free_bikes IS NOT NULL").where(
        has_valid_coordinates()
    )
    return (
        with_bike_changes(Timeline.of(valid_readings, STATION_KEY), order_cols)
        .groupBy(*STATION_KEY)
        .agg(
            F.sum("rentals").alias("rentals"),
            F.sum("returns").alias("returns"),
            F.max(F.struct(*order_cols)).alias("last"),
        )
        .select(*STATION_KEY, "last.latitude", "last.longitude", "rentals", "returns")
    )


def _fit_by_joins(pairs: DataFrame, iterations: int) -> DataFrame:
    """Fit one scaling factor per origin and one per destination.

    The pairs never change, so they are cached under both partitionings and each iteration shuffles
    only per-station sums.
    """
    with (
        cached(pairs.repartition(*_ORIGIN)) as by_origin,
        cached(pairs.repartition(*_DESTINATION)) as by_destination,
    ):
        origin_factors = by_origin.selectExpr(*_ORIGIN, "1D AS push").distinct()
        destination_factors = by_destination.selectExpr(
            *_DESTINATION, "1D AS pull"
        ).distinct()
        for _ in range(iterations):
            destination_factors = (
                by_origin.join(origin_factors, _ORIGIN)
                .groupBy(_DESTINATION)
                .agg(F.expr("max(returns) / sum(trips * push) AS pull"))
            )
            origin_factors = materialized(
                by_destination.join(destination_factors, _DESTINATION)
                .groupBy(_ORIGIN)
                .agg(F.expr("max(rentals) / sum(trips * pull) AS push"))
            )
    return (
        pairs.join(origin_factors, _ORIGIN)
        .join(destination_factors, _DESTINATION)
        .selectExpr(*_ORIGIN, "to_station_id", "metres", "trips * push * pull AS trips")
    )
