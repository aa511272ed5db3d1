"""NumPy steps that tasks apply to pieces whose size the calling operator has bounded."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# These functions travel with their tasks, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_MATRIX_CELLS = 4_000_000


def find_local_components(
    batches: Iterator[pd.DataFrame], chunk_rows: int
) -> Iterator[pd.DataFrame]:
    """For each chunk of edges ``(group, node, other)``, every node with the least node it reaches."""
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            edges = batch.iloc[start : start + chunk_rows]
            group_of, groups = pd.factorize(edges["group"])
            ends = np.column_stack(
                [np.tile(group_of, 2), np.append(edges["node"], edges["other"])]
            )
            nodes, index = np.unique(ends, axis=0, return_inverse=True)
            root = _find_component_roots(len(nodes), *index.reshape(2, -1))
            yield pd.DataFrame(
                {
                    "group": groups[nodes[:, 0]],
                    "node": nodes[:, 1],
                    "root": nodes[root, 1],
                }
            )


def _find_component_roots(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    root = np.arange(count)
    while (root[left] != root[right]).any():
        ends = root[left], root[right]
        np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
        while (root[root] != root).any():
            root = root[root]
    return root


def greedy_transfers(candidates: pd.DataFrame) -> pd.DataFrame:
    """Serve candidate transfers of one city in order, each as far as surplus and need allow."""
    ordered = candidates.sort_values(
        ["whole_metres", "from_station_id", "to_station_id"]
    )
    surplus = dict(zip(ordered["from_station_id"], ordered["surplus"]))
    need = dict(zip(ordered["to_station_id"], ordered["need"]))
    moved = []
    for giver, taker in zip(ordered["from_station_id"], ordered["to_station_id"]):
        bikes = min(surplus[giver], need[taker])
        surplus[giver] -= bikes
        need[taker] -= bikes
        moved.append(bikes)
    served = ordered.assign(bikes=moved)
    return served.loc[
        served["bikes"] > 0,
        ["city", "from_station_id", "to_station_id", "bikes", "metres"],
    ]


def fit_trip_matrix(pairs: pd.DataFrame, iterations: int) -> pd.DataFrame:
    """Scale one city's trips alternately to its stations' returns and to their rentals."""
    origin, _ = pd.factorize(pairs["from_station_id"])
    destination, _ = pd.factorize(pairs["to_station_id"])
    trips, rentals, returns = (
        pairs[name].to_numpy() for name in ("trips", "rentals", "returns")
    )
    for _ in range(iterations):
        trips = trips * returns / np.bincount(destination, trips)[destination]
        trips = trips * rentals / np.bincount(origin, trips)[origin]
    return pairs.assign(trips=trips).drop(columns=["rentals", "returns"])


def plan_truck_route(
    stops: pd.DataFrame, capacity: int, earth_radius: float
) -> pd.DataFrame:
    """Drive through a few stations, always to the nearest station where the truck can do a full job.

    A stop is a full job if it settles the station, or fills or empties the whole truck. Only when
    there is none does the truck make a partial stop. It loads no more than they still need,
    so it starts and ends empty.
    """
    stops = stops.sort_values("station_id")
    points = stops[["x", "y", "z"]].to_numpy()
    balance = stops["balance"].to_numpy().copy()
    to_load = min(balance.clip(min=0).sum(), -balance.clip(max=0).sum())
    here, load, visits = int(balance.argmax()), 0, []
    while to_load or load:
        possible = balance.clip(-load, min(capacity - load, to_load))
        full_job = (possible != 0) & (
            (possible == balance) | (abs(possible) == capacity)
        )
        chord = np.linalg.norm(points - points[here], axis=1)
        here = int(
            np.where(
                full_job if full_job.any() else possible != 0, chord, np.inf
            ).argmin()
        )
        bikes = int(possible[here])
        balance[here] -= bikes
        load += bikes
        to_load -= max(bikes, 0)
        leg = 2 * earth_radius * np.arcsin(min(chord[here] / (2 * earth_radius), 1.0))
        visits.append((here, len(visits) + 1, bikes, load, leg if visits else 0.0))
    tour = pd.DataFrame(visits, columns=["row", "stop", "bikes", "load", "metres"])
    visited = stops.iloc[tour.pop("row").tolist()].drop(
        columns=["x", "y", "z", "balance"]
    )
    return pd.concat([visited.reset_index(drop=True), tour], axis=1)


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """All squared Euclidean distances between two sets of vectors."""
    squares = (
        (rows**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * rows @ others.T
    )
    return np.maximum(squares, 0)


def _chunk_slices(count: int, width: int) -> Iterator[slice]:
    """Slices of ``count`` rows, each small enough for a matrix with ``width`` columns."""
    step = max(1, _MAX_MATRIX_CELLS // max(width, 1))
    return (slice(start, start + step) for start in range(0, count, step))


def find_nearest_centroid(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest of a few centres, and its squared distance, which is 0 only on a centre."""
    squares = np.array([((vectors - centre) ** 2).sum(axis=1) for centre in centres])
    return squares.argmin(axis=0), squares.min(axis=0)


def compute_cluster_totals(
    batch: pd.DataFrame, attempts: list[np.ndarray]
) -> pd.DataFrame:
    """For each centre of each attempt, the number, squared error and summed ``profile`` of its rows."""
    vectors = np.stack(batch["profile"].to_numpy())
    totals = []
    for attempt, centres in enumerate(attempts):
        cluster, error = find_nearest_centroid(vectors, centres)
        rows = (
            pd.DataFrame(vectors)
            .add_prefix("sum_")
            .assign(cluster=cluster, error=error, stations=1)
        )
        totals.append(
            rows.groupby("cluster", as_index=False).sum().assign(attempt=attempt)
        )
    return pd.concat(totals)


def with_cluster(
    batch: pd.DataFrame, centres: np.ndarray, means: np.ndarray
) -> pd.DataFrame:
    """Add ``cluster``, the nearest centre, and the ``distance`` to that cluster's entry in ``means``."""
    vectors = np.stack(batch["profile"].to_numpy())
    cluster, _ = find_nearest_centroid(vectors, centres)
    return batch.assign(
        cluster=cluster, distance=np.linalg.norm(vectors - means[cluster], axis=1)
    )


def with_nearest_pivot(batch: pd.DataFrame, pivots: np.ndarray) -> pd.DataFrame:
    """Add ``cell``, the number of the pivot nearest to each row's ``profile``."""
    vectors = np.stack(batch["profile"].to_numpy())
    pieces = _chunk_slices(len(vectors), len(pivots))
    cells = [
        squared_distances(vectors[piece], pivots).argmin(axis=1) for piece in pieces
    ]
    return batch.assign(cell=np.concatenate(cells))


def with_cells_to_search(
    block: pd.DataFrame, pivots: np.ndarray, count: int, thoroughness: float
) -> pd.DataFrame:
    """Add ``cells``: those whose border is nearer than a share of the ``count``-th peer in a block.

    All rows of the block lie in one cell. The border with another is the plane half way between
    the two pivots.
    """
    vectors = np.stack(block["profile"].to_numpy())
    home = int(block["cell"].iloc[0])
    spacing = np.maximum(
        np.linalg.norm(pivots - pivots[home], axis=1), np.finfo(float).eps
    )
    cells = []
    for piece in _chunk_slices(len(vectors), len(vectors) + len(pivots)):
        to_pivots = squared_distances(vectors[piece], pivots)
        # Other pivots are stations too, so they bound the search from a sparse cell.
        known = np.hstack(
            [squared_distances(vectors[piece], vectors), np.delete(to_pivots, home, 1)]
        )
        reach = np.inf
        if known.shape[1] > count:
            reach = np.sqrt(np.partition(known, count, axis=1)[:, [count]])
        to_borders = (to_pivots - to_pivots[:, [home]]) / (2 * spacing)
        wanted = (to_borders <= thoroughness * reach) | (np.sqrt(to_pivots) <= reach)
        cells.extend(np.flatnonzero(row).astype("int32") for row in wanted)
    return block.assign(cells=pd.Series(cells, index=block.index, dtype=object))


def find_nearest_profiles(
    searchers: pd.DataFrame, members: pd.DataFrame, count: int
) -> pd.DataFrame:
    """For each searching station, the ``count`` members with the nearest profiles."""
    if searchers.empty or members.empty:
        return pd.DataFrame()
    own, others = (
        np.stack(side["profile"].to_numpy()) for side in (searchers, members)
    )
    count = min(count, len(others))
    found = np.concatenate(
        [
            np.argpartition(squared_distances(own[piece], others), count - 1, axis=1)[
                :, :count
            ]
            for piece in _chunk_slices(len(own), len(others))
        ]
    ).ravel()
    asking = np.repeat(np.arange(len(own)), count)
    return pd.DataFrame(
        {
            "city": searchers["city"].to_numpy()[asking],
            "station_id": searchers["station_id"].to_numpy()[asking],
            "other_city": members["city"].to_numpy()[found],
            "other_station_id": members["station_id"].to_numpy()[found],
            "distance": np.linalg.norm(own[asking] - others[found], axis=1),
        }
    )
