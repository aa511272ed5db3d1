"""Cluster stations by daily usage profile, as an alternative to fixed persona thresholds."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.kernels import (
    compute_cluster_totals,
    find_nearest_centroid,
    with_cluster,
)
from spokehouse.models.profiles import BLOCKS_PER_DAY
from spokehouse.schemas import STATION_KEY
from spokehouse.session import checkpoint_reliably

_DRAW_ROUNDS, _DRAWS_PER_ROUND = 4, 32
_ATTEMPTS, _STEPS_PER_ATTEMPT = 16, 30
_MIN_IMPROVEMENT = 1e-3
# Floating-point sums are order-dependent; round so that this noise doesn't decide which run is best.
_DIGITS = 9
_SUM_COLUMNS = [f"sum_{block}" for block in range(BLOCKS_PER_DAY)]


class _Clusters(NamedTuple):
    """Statistics of the non-empty clusters after assigning every station to its nearest centroid."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    centre_error: float

    @property
    def error(self) -> float:
        """Sum of squared distances to the cluster means. Never exceeds ``centre_error``."""
        return max(
            self.centre_error
            - self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1),
            0.0,
        )


def usage_clusters(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on ``station_profiles`` and return each station's ``cluster`` and ``distance`` to its mean.

    Initialization uses k-means|| (Bahmani et al., 2012), which samples from all stations and favours
    rare profiles. Several initializations are refined together on the full dataset and the best is kept.
    Sampling is hash-based, so the result doesn't depend on the partitioning.
    """
    profiles = checkpoint_reliably(profiles.select(*STATION_KEY, "readings", "profile"))
    centroids = means = candidates = _sample_candidate_centroids(profiles)
    if len(candidates):
        (cells,) = _evaluate_centroids(profiles, [candidates])
        unique_inits = {
            init.tobytes(): init
            for init in (_start(cells, num_clusters, seed) for seed in range(_ATTEMPTS))
        }
        best = _refine_clusters(profiles, list(unique_inits.values()))
        order = np.lexsort(best.means.round(_DIGITS).T)
        centroids = best.centres[order]
        means = best.means[order]
    return _assign_clusters(profiles, centroids, means).drop("profile")


def _assign_clusters(
    profiles: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    schema = f"{profiles.schema.toDDL()}, cluster int, distance double"
    return profiles.mapInPandas(
        lambda batches: (with_cluster(batch, centroids, means) for batch in batches),
        schema,
    )


def _sample_candidate_centroids(profiles: DataFrame) -> np.ndarray:
    """Sample distinct profiles in rounds, weighted by squared distance to the nearest existing candidate."""
    candidates = np.array(
        [
            row.profile
            for row in profiles.orderBy(F.xxhash64(*STATION_KEY), *STATION_KEY).take(1)
        ]
    )
    for round_number in range(_DRAW_ROUNDS if len(candidates) else 0):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*STATION_KEY, F.lit(round_number)), 12)
            + 0.5
        ) / 2**52
        remaining_df = _assign_clusters(profiles, candidates, candidates).where(
            "distance > 0"
        )
        sampled = remaining_df.orderBy(
            -F.log(uniform) / F.col("distance") ** 2, *STATION_KEY
        ).take(_DRAWS_PER_ROUND)
        candidates = np.unique([*candidates, *(row.profile for row in sampled)], axis=0)
    return candidates


def _evaluate_centroids(
    profiles: DataFrame, centroid_sets: list[np.ndarray]
) -> list[_Clusters]:
    """Compute cluster statistics for several sets of centroids in a single pass over all stations."""
    metric_cols = ["stations", "error", *_SUM_COLUMNS]
    schema = ", ".join(
        ["attempt long", "cluster long", *(f"{name} double" for name in metric_cols)]
    )
    totals_df = profiles.mapInPandas(
        lambda batches: (
            compute_cluster_totals(batch, centroid_sets) for batch in batches
        ),
        schema,
    )
    totals_df = totals_df.groupBy("attempt", "cluster").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    results = []
    for attempt, rows in (
        totals_df.toArrow().to_pandas().sort_values("cluster").groupby("attempt")
    ):
        sizes = rows["stations"].to_numpy()
        means = rows[_SUM_COLUMNS].to_numpy() / sizes[:, None]
        results.append(
            _Clusters(
                centroid_sets[attempt][rows["cluster"]],
                means,
                sizes,
                rows["error"].sum(),
            )
        )
    return results


def _refine_clusters(
    profiles: DataFrame, initial_centroids: list[np.ndarray]
) -> _Clusters:
    """Return the best run of Lloyd's algorithm. Each run stops on convergence or before a cluster becomes empty."""
    finished, active = [], _evaluate_centroids(profiles, initial_centroids)
    while active:
        updates = zip(
            active,
            _evaluate_centroids(profiles, [previous.means for previous in active]),
        )
        active = []
        for previous, current in updates:
            if len(current.sizes) < len(previous.sizes):
                finished.append(previous)
            else:
                (
                    active
                    if current.error < (1 - _MIN_IMPROVEMENT) * previous.error
                    else finished
                ).append(current)
    return min(
        finished,
        key=lambda result: (-len(result.sizes), float(f"{result.error:.{_DIGITS}g}")),
    )


def _start(cells: _Clusters, num_clusters: int, seed: int) -> np.ndarray:
    """Run size-weighted k-means++ on the candidates' Voronoi cells, then refine while no cluster is empty."""
    if len(cells.sizes) <= num_clusters:
        return cells.centres
    rng = np.random.default_rng(seed)
    centroids = []
    squared_distances = 1.0
    for _ in range(num_clusters):
        weights = cells.sizes * squared_distances
        centroids.append(
            cells.centres[rng.choice(len(weights), p=weights / weights.sum())]
        )
        _, squared_distances = find_nearest_centroid(cells.centres, centroids)
    means = next_means = np.array(centroids)
    for _ in range(_STEPS_PER_ATTEMPT):
        membership = (
            np.eye(num_clusters)[find_nearest_centroid(cells.centres, next_means)[0]].T
            * cells.sizes
        )
        if not membership.any(axis=1).all():
            break
        means = next_means
        next_means = membership @ cells.means / membership.sum(axis=1, keepdims=True)
    return means[np.lexsort(means.round(_DIGITS).T)]
