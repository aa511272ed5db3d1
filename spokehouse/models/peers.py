"""Nearest-neighbour search over daily station profiles across all cities, without an all-pairs comparison."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.kernels import (
    find_nearest_profiles,
    with_cells_to_search,
    with_nearest_pivot,
)
from spokehouse.models.profiles import sample_representative_profiles
from spokehouse.schemas import STATION_KEY
from spokehouse.session import (
    checkpoint_reliably,
    max_group_rows,
    num_shuffle_partitions,
)

# Sampling can return up to twice the upper limit, which is a 6 MB broadcast.
_LEAST_PIVOTS, _MOST_PIVOTS = 32, 32_768
_CELL_PROFILES_SCHEMA = (
    "city string, station_id string, profile array<double>, cell int"
)
_PAIRS_SCHEMA = "city string, station_id string, other_city string, other_station_id string, distance double"


def similar_stations(
    profiles: DataFrame, count: int = 5, thoroughness: float = 0.5
) -> DataFrame:
    """Return the ``count`` nearest neighbours of each station in ``station_profiles``, excluding itself.

    About sqrt(n) stations are sampled as pivots, and each station is assigned to the Voronoi cell of
    its nearest pivot. The neighbours in that cell determine its search radius, and every cell whose
    boundary is within ``thoroughness`` times that radius is searched. At 1 the search is exact; at
    0.5 it scans a fraction of the cells with about 99% recall.
    """
    spark = profiles.sparkSession
    profiles = checkpoint_reliably(profiles.select(*STATION_KEY, "profile"))
    num_pivots = min(max(math.isqrt(profiles.count()), _LEAST_PIVOTS), _MOST_PIVOTS)
    pivots_bc = spark.sparkContext.broadcast(
        sample_representative_profiles(profiles, num_pivots)[0]
    )
    assigned_df = checkpoint_reliably(
        profiles.mapInPandas(
            lambda batches: (
                with_nearest_pivot(batch, pivots_bc.value) for batch in batches
            ),
            _CELL_PROFILES_SCHEMA,
        )
    )
    search_plan_df = checkpoint_reliably(
        _split_cells_into_blocks(assigned_df, "block")[0]
        .groupBy("cell", "block")
        .applyInPandas(
            lambda block: with_cells_to_search(
                block, pivots_bc.value, count, thoroughness
            ),
            f"{_CELL_PROFILES_SCHEMA}, block bigint, cells array<int>",
        )
    )
    queries_df, query_blocks_df = _split_cells_into_blocks(
        search_plan_df.selectExpr(*STATION_KEY, "profile", "explode(cells) AS cell"),
        "searcher_block",
    )
    # Among stations with identical profiles, only count + 1 are needed as candidates.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("profile").orderBy(*STATION_KEY)
    )
    capped_df = (
        assigned_df.withColumn("nth", duplicate_rank)
        .where(F.col("nth") <= count + 1)
        .drop("nth")
    )
    candidates_df, candidate_blocks_df = _split_cells_into_blocks(
        capped_df, "member_block"
    )
    cogroup_keys = ["cell", "searcher_block", "member_block"]
    grouped_sides = [
        df.join(other_blocks_df, "cell")
        .repartition(num_shuffle_partitions(spark), *cogroup_keys)
        .groupBy(cogroup_keys)
        for df, other_blocks_df in (
            (queries_df, candidate_blocks_df),
            (candidates_df, query_blocks_df),
        )
    ]
    pairs_df = (
        grouped_sides[0]
        .cogroup(grouped_sides[1])
        .applyInPandas(
            lambda queries, candidates: find_nearest_profiles(
                queries, candidates, count + 1
            ),
            _PAIRS_SCHEMA,
        )
    )
    rank_window = Window.partitionBy(*STATION_KEY).orderBy(
        "distance", "other_city", "other_station_id"
    )
    return (
        pairs_df.where("city != other_city OR station_id != other_station_id")
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= count)
        .select(*STATION_KEY, "rank", "other_city", "other_station_id", "distance")
    )


def _split_cells_into_blocks(
    df: DataFrame, block_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's rows into blocks of bounded size. Return the salted rows and all (cell, block) pairs."""
    max_rows = max_group_rows(df.sparkSession)
    block_counts_df = checkpoint_reliably(
        df.groupBy("cell").agg(F.expr(f"ceil(count(*) / {max_rows}) AS blocks"))
    )
    salted_df = df.join(block_counts_df, "cell").selectExpr(
        *df.columns, f"pmod(xxhash64(city, station_id), blocks) AS {block_col}"
    )
    return salted_df, block_counts_df.selectExpr(
        "cell", f"explode(sequence(0, blocks - 1)) AS {block_col}"
    )
