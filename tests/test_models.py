"""Tests for the models: holdout accuracy, data leakage and recovery of synthetic ground truth."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokehouse.models import (
    clusters,
    faults,
    forecast,
    peers,
    siting,
    stockout,
    unmet_demand,
)
from spokehouse.models.profiles import station_profiles
from spokehouse.queries import models as queries
from spokehouse.queries import models_sql
from spokehouse.queries.inputs import STAGING_DAY, staged
from spokehouse.schemas import STAGING_SCHEMA, STATION_KEY
from tests.builders import at, make_df, reading
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples

PROFILES_SCHEMA = (
    "city string, station_id string, readings bigint, profile array<double>"
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def make_profiles_df(spark, vectors):
    rows = [
        {"city": "X", "station_id": str(n), "profile": list(v)}
        for n, v in enumerate(vectors)
    ]
    return make_df(spark, PROFILES_SCHEMA, rows)


def with_scaled_bike_counts(readings_df, condition):
    return readings_df.withColumn(
        "free_bikes", F.col("free_bikes") * F.when(condition, 3).otherwise(1)
    )


@pytest.mark.parametrize(
    "query, sql, estimate",
    [
        (queries.bikes_forecast, models_sql.FORECAST_OUTCOMES, "predicted"),
        (queries.stockout_risk, models_sql.STOCKOUT_OUTCOMES, "probability"),
        (queries.new_station_demand, models_sql.DAILY_ACTIVITY, "predicted"),
    ],
    ids=["forecast", "stockout", "siting"],
)
def test_edge_case_rows_produce_exact_outcomes_and_finite_estimates(
    spark, odd_rows, query, sql, estimate
):
    result_df = query(spark, odd_rows)
    assert_same_rows(result_df.drop(estimate), run_sql(sql, odd_rows))
    assert to_pandas(result_df)[estimate].between(0, 1e300).all()


@pytest.mark.parametrize("query", [queries.unmet_demand, queries.faulty_station_scores])
def test_edge_case_rows_produce_finite_scores(spark, odd_rows, query):
    numeric_pdf = to_pandas(query(spark, odd_rows).drop("missing_docks")).select_dtypes(
        "number"
    )
    assert (
        len(numeric_pdf)
        and np.isfinite(numeric_pdf).all(axis=None)
        and (numeric_pdf >= 0).all(axis=None)
    )


def test_station_profiles_match_reference_sql(spark, sample):
    block_cols = [
        F.col("profile")[block].alias(f"block_{block}") for block in range(12)
    ]
    profiles_df = station_profiles(staged(spark, sample)).select(
        *STATION_KEY, "readings", *block_cols
    )
    assert_same_rows(profiles_df, run_sql(models_sql.STATION_PROFILES, sample))


def test_clustering_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    true_labels = rng.choice(4, 6_000, p=[0.8, 0.1, 0.09, 0.01])
    vectors = rng.normal(size=(4, 12))[true_labels] + rng.normal(
        scale=0.1, size=(len(true_labels), 12)
    )
    profiles_df = make_profiles_df(spark, vectors)
    result_df = clusters.usage_clusters(profiles_df)
    result_pdf = to_pandas(result_df.orderBy(F.col("station_id").cast("int")))
    assert (
        len(set(zip(true_labels, result_pdf["cluster"])))
        == result_pdf["cluster"].nunique()
        == 4
    )
    centroids = pd.DataFrame(vectors).groupby(result_pdf["cluster"]).transform("mean")
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(vectors - centroids, axis=1)
    )
    assert_same_rows(clusters.usage_clusters(profiles_df.repartition(7)), result_df)


def test_clustering_finds_rare_cluster_in_large_dataset(spark):
    rng = np.random.default_rng(2)
    true_labels = np.append(rng.integers(3, size=60_000), [3] * 4)
    centroids = rng.normal(size=(4, 12)) * np.array([[0.01], [0.01], [0.01], [0.3]])
    vectors = centroids[true_labels] + rng.normal(
        scale=0.002, size=(len(true_labels), 12)
    )
    result_pdf = to_pandas(clusters.usage_clusters(make_profiles_df(spark, vectors)))
    assert (result_pdf["distance"] ** 2).sum() <= 1.001 * (
        (vectors - centroids[true_labels]) ** 2
    ).sum()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    result_df = clusters.usage_clusters(
        make_profiles_df(spark, [[0.0] * 12] * 5 + [[0.25, -0.25] * 6])
    )
    assert set(to_sorted_tuples(result_df, "cluster", "distance")) == {
        (0, 0.0),
        (1, 0.0),
    }


def _compute_peer_recall(spark, vectors: np.ndarray, **options) -> float:
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    peers_pdf = to_pandas(
        peers.similar_stations(make_profiles_df(spark, vectors), **options)
    )
    station_ids = peers_pdf["station_id"].astype(int)
    peer_ids = peers_pdf["other_station_id"].astype(int)
    k = min(5, len(vectors) - 1)
    assert len(set(zip(station_ids, peer_ids))) == len(peers_pdf) == k * len(vectors)
    assert (station_ids != peer_ids).all()
    assert peers_pdf["distance"].to_numpy() == pytest.approx(
        distances[station_ids, peer_ids]
    )
    return (peers_pdf["distance"] <= np.sort(distances)[station_ids, k] + 1e-9).mean()


def test_peer_search_has_high_recall_on_random_vectors(spark):
    assert (
        _compute_peer_recall(spark, np.random.default_rng(2).normal(size=(1_500, 12)))
        > 0.97
    )


def test_peer_search_at_full_thoroughness_is_exact_with_duplicate_profiles(
    either_spark,
):
    vectors = np.vstack(
        [np.random.default_rng(3).normal(size=(50, 12)), np.zeros((25, 12))]
    )
    assert _compute_peer_recall(either_spark, vectors, thoroughness=1) == 1


def test_peer_search_returns_all_other_stations_when_fewer_than_k(spark):
    assert _compute_peer_recall(spark, np.eye(12)[:3]) == 1


def test_forecast_beats_baseline_without_leaking_forecast_day(spark, sample):
    readings_df = staged(spark, sample)
    result_df = forecast.forecast_bikes(readings_df, STAGING_DAY)
    hourly_pdf = to_pandas(result_df)
    assert set(hourly_pdf.groupby(list(STATION_KEY)).size()) == {24}
    rmse = (
        hourly_pdf[["predicted", "baseline"]].sub(hourly_pdf["actual"], axis=0) ** 2
    ).mean() ** 0.5
    assert rmse["predicted"] < 0.85 * rmse["baseline"]
    perturbed_df = with_scaled_bike_counts(
        readings_df, F.col("reported_at") >= at("2025-03-31")
    )
    assert_same_rows(
        forecast.forecast_bikes(perturbed_df, STAGING_DAY).drop("actual"),
        result_df.drop("actual"),
    )


def test_stockout_risk_has_high_auc_without_leaking_future_readings(spark, sample):
    readings_df = staged(spark, sample)
    is_after_cutoff = F.col("reported_at") > at("2025-03-31 00:45")
    result_df = stockout.stockout_risk(readings_df, STAGING_DAY)
    scored_pdf = to_pandas(result_df)
    ran_empty = scored_pdf["ran_empty"]
    mann_whitney_u = (
        scored_pdf["probability"].rank()[ran_empty].mean() - (ran_empty.sum() + 1) / 2
    )
    assert mann_whitney_u / (~ran_empty).sum() > 0.85
    assert ((scored_pdf["probability"] - ran_empty) ** 2).mean() < 0.9 * ran_empty.var()
    perturbed_result_df = stockout.stockout_risk(
        with_scaled_bike_counts(readings_df, is_after_cutoff), STAGING_DAY
    )
    assert_same_rows(
        perturbed_result_df.where(~is_after_cutoff), result_df.where(~is_after_cutoff)
    )


def test_site_demand_correlates_with_actuals_without_target_leakage(spark, sample):
    readings_df = staged(spark, sample)
    result_df = siting.new_station_demand(readings_df)
    sites_pdf = to_pandas(result_df)
    assert sites_pdf["actual"].rank().corr(sites_pdf["predicted"].rank()) > 0.45
    median_site = sites_pdf.sort_values("actual").iloc[len(sites_pdf) // 2]
    is_median = (F.col("city") == median_site["city"]) & (
        F.col("station_id") == median_site["station_id"]
    )
    perturbed_row = (
        siting.new_station_demand(with_scaled_bike_counts(readings_df, is_median))
        .where(is_median)
        .first()
    )
    assert perturbed_row.actual == pytest.approx(3 * median_site["actual"], rel=1e-9)
    assert perturbed_row.predicted == pytest.approx(median_site["predicted"], rel=1e-9)


def test_predicts_demand_for_planned_site(spark, small_sample):
    readings_df = staged(spark, small_sample)
    site = readings_df.where("latitude != 0").first().asDict() | {
        "station_id": "planned",
        "slots": 20,
    }
    planned_df = make_df(spark, STAGING_SCHEMA, [site]).select(
        *STATION_KEY, "latitude", "longitude", "slots"
    )
    row = (
        siting.new_station_demand(readings_df, planned_df)
        .where("station_id = 'planned'")
        .first()
    )
    assert row.actual is None and row.predicted > 0


def _make_readings(station_id: str, counts: list[int], **overrides) -> list[dict]:
    start = at("2025-03-03")
    step = dt.timedelta(minutes=30)
    return [
        reading(station_id, start + n * step, count, **overrides)
        for n, count in enumerate(counts)
    ]


def test_lost_rides_match_simulated_unmet_demand(spark):
    """Simulate one rider every 30 minutes with a nightly restock that falls short on one day."""
    bike_counts = [
        max(start - poll, 0) for start in (60, 60, 60, 24, 60) for poll in range(48)
    ]
    mirrored = _make_readings("drains", bike_counts) + _make_readings(
        "fills", [100 - n for n in bike_counts], city="Y"
    )
    rows = [
        row | {"empty_slots": 100 - row["free_bikes"], "slots": 100} for row in mirrored
    ]
    rows += _make_readings("docks unknown", [9, 8, 10] * 50, empty_slots=0, city="Z")
    daily_pdf = to_pandas(
        unmet_demand.unmet_demand(make_df(spark, STAGING_SCHEMA, rows))
    )
    totals_pdf = daily_pdf.groupby("station_id").sum(numeric_only=True)
    lost_cols = ["lost_rentals", "lost_returns"]
    assert totals_pdf.loc[
        "drains", ["empty_minutes", *lost_cols]
    ].tolist() == pytest.approx([720, 23, 0], rel=0.1)
    assert totals_pdf.loc[
        "fills", ["full_minutes", *lost_cols]
    ].tolist() == pytest.approx([720, 0, 23], rel=0.1)
    assert totals_pdf.loc["docks unknown", "full_minutes"] == 0


def test_injected_faults_rank_highest(either_spark):
    rng = random.Random(6)

    def random_walk(
        min_bikes: int = 0, step_probability: float = 0.5, max_bikes: int = 10
    ) -> list[int]:
        counts = [5]
        for _ in range(400):
            step = (
                rng.choice([-3, -2, -1, 1, 2, 3])
                if rng.random() < step_probability
                else 0
            )
            counts.append(min(max(counts[-1] + step, min_bikes), max_bikes))
        return counts

    rows = [
        row
        for n in range(40)
        for row in _make_readings(
            f"healthy {n}", random_walk(step_probability=0.2 + n / 60)
        )
    ]
    rows += _make_readings("stuck_sensor", random_walk()[:200] + [4] * 200)
    rows += _make_readings("dead_docks", random_walk(), slots=15)
    rows += _make_readings("unrentable_bikes", random_walk(min_bikes=3))
    scores_df = faults.faulty_station_scores(
        make_df(either_spark, STAGING_SCHEMA, rows)
    )
    flagged = to_sorted_tuples(
        scores_df.where("rank <= 3 OR likely_fault IS NOT NULL"),
        "station_id",
        "likely_fault",
    )
    assert flagged == [
        (fault, fault) for fault in ("dead_docks", "stuck_sensor", "unrentable_bikes")
    ]


def test_fault_scores_use_full_history_unless_lookback_is_set(spark):
    rows = _make_readings("repaired", [5, 6] * 24 * 20)
    readings_df = make_df(
        spark,
        STAGING_SCHEMA,
        [row | {"slots": 14} for row in rows[: 48 * 10]] + rows[48 * 10 :],
    )
    assert faults.faulty_station_scores(readings_df).first().missing_docks == 2
    assert (
        faults.faulty_station_scores(readings_df, recent_days=7).first().missing_docks
        == 0
    )
