"""Predict demand for planned stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import great_circle_distance, has_valid_coordinates
from spokehouse.functions.times import DAY, elapsed
from spokehouse.models.linear import fit_linear
from spokehouse.operators.activity import bike_changes
from spokehouse.operators.rows import join_lookup
from spokehouse.schemas import COORDINATE_COLUMNS, STATION_KEY
from spokehouse.session import checkpoint_reliably

_FOLDS = 5
# Grid cell widths for the neighbourhood features, in degrees of latitude.
_AREAS = {"city_wide": 720, "district": 0.02, "block": 0.006}
# Prior weight, in stations, for smoothing an area's mean towards the next coarser level.
_PRIOR_STATIONS = 2
_SITE_FEATURES = {
    "log_slots": "ln(1 + coalesce(slots, 0))",
    "size_unknown": "IF(slots IS NULL, 1D, 0D)",
    "remoteness": "ln(1 + least(coalesce(from_centre, 0), 20000) / 500)",
}


def new_station_demand(
    staged: DataFrame, planned: DataFrame | None = None
) -> DataFrame:
    """Return each station's ``actual`` and out-of-fold ``predicted`` bike movements per day.

    Features are a site's capacity, its distance from the city centre and the activity of nearby
    stations. To prevent target leakage, each held-out fold's counts are excluded from both the
    training targets and the neighbourhood features used to predict it.

    ``planned`` adds sites that have only ``city``, ``station_id``, ``latitude``, ``longitude`` and
    ``slots``. They are returned with a null ``actual``.
    """
    sites = _aggregate_sites(staged).join(_daily_activity(staged), list(STATION_KEY))
    if planned is not None:
        sites = sites.unionByName(planned, allowMissingColumns=True)
    # City centres are approximate, so checkpoint to give all downstream aggregates the same values.
    site_features = checkpoint_reliably(_with_site_features(checkpoint_reliably(sites)))
    cv_splits = checkpoint_reliably(_with_neighbourhood_features(site_features))
    features = [
        *_SITE_FEATURES,
        *(f"{area}_{suffix}" for area in _AREAS for suffix in ("lift", "size")),
    ]
    prediction = fit_linear(cv_splits, features, "target", separately_by="world")
    # Clip predictions to between zero and the largest target in the model's training data.
    clipped = F.greatest(F.least(prediction, "busiest"), F.lit(0.0))
    return cv_splits.filter("world = fold").select(
        *STATION_KEY, "actual", F.expm1(clipped).alias("predicted")
    )


def _daily_activity(staged: DataFrame) -> DataFrame:
    return (
        bike_changes(staged)
        .groupBy(*STATION_KEY)
        .agg(
            F.expr("sum(rentals + returns) AS moves"),
            elapsed(F.min("reported_at"), F.max("reported_at"), DAY).alias("days"),
        )
        .filter("days >= 1")
        .selectExpr(*STATION_KEY, "moves / days AS actual")
    )


def _aggregate_sites(staged: DataFrame) -> DataFrame:
    """Average each station's coordinates and capacity, ignoring invalid and placeholder values."""
    has_location = has_valid_coordinates() & F.expr("latitude != 0 OR longitude != 0")
    return staged.groupBy(*STATION_KEY).agg(
        *(
            F.round(F.avg(F.when(has_location, F.col(name))), 7).alias(name)
            for name in COORDINATE_COLUMNS
        ),
        F.expr("avg(IF(slots > 0, slots, NULL)) AS slots"),
    )


def _with_site_features(sites: DataFrame) -> DataFrame:
    centres = sites.groupBy("city").agg(
        F.expr("percentile_approx(latitude, 0.5) AS centre_latitude"),
        F.expr("percentile_approx(longitude, 0.5) AS centre_longitude"),
    )
    scaled_longitude = "longitude * cos(radians(centre_latitude))"
    grid_cells = {
        name: f"xxhash64(city, rint(latitude / {width}), rint({scaled_longitude} / {width}))"
        for name, width in _AREAS.items()
    }
    return (
        join_lookup(sites, centres, ["city"])
        .withColumn("from_centre", great_circle_distance("centre_"))
        .selectExpr(
            *STATION_KEY,
            "actual",
            f"pmod(xxhash64(city, station_id), {_FOLDS}) AS fold",
            *(
                f"{expr} AS {name}"
                for name, expr in (_SITE_FEATURES | grid_cells).items()
            ),
        )
    )


def _with_neighbourhood_features(sites: DataFrame) -> DataFrame:
    """Return one row per site and cross-validation split (``world``), with leave-one-out area features."""
    cv_splits = sites.selectExpr(
        "*", f"explode(sequence(0, {_FOLDS - 1})) AS world"
    ).selectExpr("*", "IF(world = fold, NULL, log1p(actual)) AS target")
    split_stats = cv_splits.groupBy("world").agg(
        F.expr("coalesce(avg(target), 0) AS level"),
        F.expr("coalesce(max(target), 0) AS busiest"),
    )
    enriched = cv_splits.join(F.broadcast(split_stats), "world")
    for area in _AREAS:
        area_totals = cv_splits.groupBy("world", area).agg(
            F.expr("coalesce(sum(target), 0) AS total"),
            F.expr("count(target) AS stations"),
        )
        neighbour_count = "(stations - IF(target IS NULL, 0, 1))"
        lift = f"(total - coalesce(target, 0) - {neighbour_count} * level) / ({neighbour_count} + {_PRIOR_STATIONS})"
        enriched = join_lookup(enriched, area_totals, ["world", area]).selectExpr(
            "* EXCEPT (total, stations, level)",
            f"{lift} AS {area}_lift",
            f"log1p({neighbour_count}) AS {area}_size",
            f"level + {lift} AS level",
        )
    return enriched
