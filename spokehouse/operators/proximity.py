"""Exact radius joins, k-nearest-neighbor search and clustering without a per-city cross join.

Input rows must have valid ``latitude`` and ``longitude`` values, and are only matched with rows
that share their ``group`` value. Right-side columns are returned as ``other_<name>``.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import (
    AXES,
    EARTH_RADIUS,
    great_circle_distance,
    with_cartesian_coordinates,
)
from spokehouse.operators.components import connected_components
from spokehouse.operators.rows import join_lookup
from spokehouse.schemas import COORDINATE_COLUMNS
from spokehouse.session import checkpoint_reliably, num_shuffle_partitions

# Target number of rows per grid cell that a single task compares with nearby rows.
_BLOCK_ROWS = 256
# Regions with at most this many targets are searched directly; larger ones are subdivided.
_LEAF_ROWS = 64
_CUTS_PER_AXIS = 4
_AXIS_BITS = 21
_PART = ["group", "node", "part"]
_ROUNDING_SLACK = 1e-6


def _with_other_prefix(rows: DataFrame, *shared: str) -> DataFrame:
    return rows.selectExpr(
        *(
            name if name in shared else f"{name} AS other_{name}"
            for name in rows.columns
        )
    )


def _cell_id_expr(side: float, shift: float = 0.0) -> str:
    """Build the SQL for a point's grid cell ID, after translating it by ``shift`` on each axis."""
    if EARTH_RADIUS / side >= 2 ** (_AXIS_BITS - 1) - 3:
        raise ValueError(f"Cubes of {side:.1f} metres are too small to be numbered")
    strides = (
        _cell_id_offset(1, 0, 0),
        _cell_id_offset(0, 1, 0),
        _cell_id_offset(0, 0, 1),
    )
    return " + ".join(
        f"floor(({axis} + {shift}D) / {side}D) * {stride}"
        for axis, stride in zip(AXES, strides)
    )


def _cell_id_offset(x: int, y: int, z: int) -> int:
    """Return the ID difference between two grid cells that are (x, y, z) cells apart."""
    return (x << 2 * _AXIS_BITS) + (y << _AXIS_BITS) + z


def join_within_radius(
    left: DataFrame, right: DataFrame, group: str, radius: float
) -> DataFrame:
    """Join left and right rows at most ``radius`` metres apart, adding their distance as ``metres``.

    Grid cells are twice the radius wide, so all matches for a row fall within eight cells. Dense
    cells are salted into blocks to spread their pairs across tasks.
    """
    padded_radius = radius + _ROUNDING_SLACK
    corner_offsets = ", ".join(
        f"{_cell_id_offset(*step)}L" for step in itertools.product((0, 1), repeat=3)
    )
    left_cells = (
        with_cartesian_coordinates(left)
        .selectExpr("*", f"explode(array({corner_offsets})) AS corner")
        .selectExpr(
            *left.columns,
            f"{_cell_id_expr(2 * padded_radius, -padded_radius)} + corner AS cube",
        )
    )
    right_cells = with_cartesian_coordinates(right).selectExpr(
        *right.columns, f"{_cell_id_expr(2 * padded_radius)} AS cube"
    )
    cell_key = [group, "cube"]
    block_counts = right_cells.groupBy(cell_key).agg(
        F.expr(f"ceil(count(*) / {_BLOCK_ROWS}) AS blocks")
    )
    left_cells = join_lookup(left_cells, block_counts, cell_key).selectExpr(
        "* EXCEPT (blocks)", "explode(sequence(0, blocks - 1)) AS block"
    )
    right_cells = join_lookup(right_cells, block_counts, cell_key).selectExpr(
        "* EXCEPT (blocks)",
        f"pmod(xxhash64({', '.join(right.columns)}), blocks) AS block",
    )
    join_key = [*cell_key, "block"]
    # Use a fixed partition count because this join's output is much larger than its input.
    return (
        left_cells.repartition(num_shuffle_partitions(left.sparkSession), *join_key)
        .join(_with_other_prefix(right_cells, *join_key), join_key)
        .withColumn("metres", great_circle_distance("other_"))
        .filter(F.col("metres") <= radius)
        .drop("cube", "block")
    )


def find_knn_candidates(
    queries: DataFrame, targets: DataFrame, group: str, id_column: str, count: int
) -> DataFrame:
    """Return a superset of each query's ``count`` nearest targets, with no distance limit.

    Candidates carry their distance in ``metres`` and include every target within a metre of the
    cutoff, so callers can rank by rounded distance. Among colocated targets, only the ``count``
    with the lowest IDs are kept. ``id_column`` must be unique within a group on each side.

    Targets are recursively subdivided into regions. At each level, a query prunes regions whose
    minimum distance exceeds the maximum distance to a region with at least ``count`` targets.
    """
    location_window = Window.partitionBy(group, *COORDINATE_COLUMNS).orderBy(id_column)
    eligible_targets = targets.withColumn(
        "nth", F.row_number().over(location_window)
    ).filter(f"nth <= {count}")
    members = with_cartesian_coordinates(eligible_targets.drop("nth")).selectExpr(
        "*", "'' AS parent", "'' AS region"
    )
    active_queries = with_cartesian_coordinates(queries).selectExpr(
        "*", "'' AS parent", "double('inf') AS bound"
    )
    region_key, candidate_dfs = [group, "region"], []
    while True:
        members = checkpoint_reliably(members)
        regions = checkpoint_reliably(_summarize_regions(members, group))
        is_last_level = regions.filter("NOT is_leaf").isEmpty()
        query_regions = _prune_regions(
            active_queries.join(regions, [group, "parent"]), [group, id_column], count
        )
        query_regions = (
            query_regions if is_last_level else checkpoint_reliably(query_regions)
        )
        leaves = query_regions.filter("is_leaf").select(*queries.columns, "region")
        prefixed_targets = _with_other_prefix(
            members.select(*targets.columns, "region"), *region_key
        )
        candidate_dfs.append(leaves.join(prefixed_targets, region_key).drop("region"))
        if is_last_level:
            return reduce(DataFrame.unionByName, candidate_dfs).withColumn(
                "metres", great_circle_distance("other_")
            )
        active_queries = query_regions.filter("NOT is_leaf").selectExpr(
            *queries.columns, *AXES, "region AS parent", "bound"
        )
        child_indices = ", ".join(
            f"floor(({axis} - low_{axis}) / width * {_CUTS_PER_AXIS})" for axis in AXES
        )
        members = members.join(
            regions.filter("NOT is_leaf").drop("parent"), region_key
        ).selectExpr(
            *targets.columns,
            *AXES,
            "region AS parent",
            f"concat(region, {child_indices}) AS region",
        )


def _summarize_regions(members: DataFrame, group: str) -> DataFrame:
    """Compute each region's target count, bounding box and ``is_leaf`` flag."""
    is_leaf = F.expr(f"size <= {_LEAF_ROWS} OR width < {_ROUNDING_SLACK}")
    return _compute_bounding_boxes(members, [group, "parent", "region"]).withColumn(
        "is_leaf", is_leaf
    )


def _compute_bounding_boxes(
    points: DataFrame, key: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the point count (``size``) and the bounding box corners and ``width`` for each key."""
    bounds = [F.expr(f"min({axis}) AS low_{axis}") for axis in AXES]
    bounds += [F.expr(f"max({axis}) AS high_{axis}") for axis in AXES]
    width = F.greatest(*(F.expr(f"high_{axis} - low_{axis}") for axis in AXES))
    return (
        points.groupBy(key)
        .agg(F.count("*").alias("size"), *bounds, *extra_aggs)
        .withColumn("width", width)
    )


def _vector_norm_expr(offset: str) -> str:
    """Build the SQL for a Euclidean norm from a component template, where ``{a}`` is the axis."""
    return (
        "sqrt(" + " + ".join(f"pow({offset.format(a=axis)}, 2)" for axis in AXES) + ")"
    )


def _prune_regions(
    query_regions: DataFrame, query_key: list[str], count: int
) -> DataFrame:
    """Tighten each query's distance bound using its candidate regions, and drop regions beyond it."""
    min_distance = _vector_norm_expr("greatest(low_{a} - {a}, {a} - high_{a}, 0)")
    max_distance = _vector_norm_expr("greatest({a} - low_{a}, high_{a} - {a})")
    upper_bound = F.min(F.expr(f"IF(size >= {count}, {max_distance}, NULL)")).over(
        Window.partitionBy(query_key)
    )
    return query_regions.withColumn("bound", F.least("bound", upper_bound)).filter(
        f"{min_distance} <= bound + 1"
    )


def _clique_cell_size(radius: float) -> float:
    """Return a cell side length such that any two points in a cell are within ``radius``."""
    return (
        2 * EARTH_RADIUS * math.sin(radius / (2 * EARTH_RADIUS)) / math.sqrt(3)
        - _ROUNDING_SLACK
    )


def flag_dense_locations(
    locations: DataFrame, group: str, radius: float, min_weight: int
) -> DataFrame:
    """Add ``is_dense``, true where the total ``weight`` within ``radius`` is at least ``min_weight``.

    Locations must be distinct. If a cell meets the threshold on its own, all its locations are
    dense. Only locations in sparser cells need a radius join, and few of those can be near any
    one location, which avoids pairwise comparisons in dense areas.
    """
    location_key = [group, *COORDINATE_COLUMNS]
    indexed = with_cartesian_coordinates(locations).selectExpr(
        *locations.columns, f"{_cell_id_expr(_clique_cell_size(radius))} AS node"
    )
    cell_weights = indexed.groupBy(group, "node").agg(
        F.sum("weight").alias("cube_weight")
    )
    indexed = checkpoint_reliably(join_lookup(indexed, cell_weights, [group, "node"]))
    sparse_cell_locations = indexed.filter(F.col("cube_weight") < min_weight).select(
        location_key
    )
    neighbor_weights = (
        join_within_radius(
            sparse_cell_locations,
            indexed.select(*location_key, "weight"),
            group,
            radius,
        )
        .groupBy(location_key)
        .agg(F.sum("other_weight").alias("near_weight"))
    )
    is_dense = F.coalesce("near_weight", "cube_weight") >= min_weight
    return indexed.join(neighbor_weights, location_key, "left").select(
        *locations.columns, is_dense.alias("is_dense")
    )


def cluster_locations(locations: DataFrame, group: str, radius: float) -> DataFrame:
    """Add a ``cluster`` ID using single-linkage clustering with a threshold of ``radius`` metres.

    Grid cells are small enough that all rows in a cell are connected. This reduces the problem to
    a bounded-degree graph of cells, where one pair within the radius confirms an edge. Dense cells
    are split into subcells. A representative point per subcell confirms most edges, and subcell
    bounding boxes rule out most others. Points are only compared for unresolved subcell pairs.
    """
    cell_size = _clique_cell_size(radius)
    indexed = with_cartesian_coordinates(locations).withColumn(
        "node", F.expr(_cell_id_expr(cell_size))
    )
    points = indexed.select(
        F.col(group).alias("group"), *COORDINATE_COLUMNS, *AXES, "node"
    ).distinct()
    members, subcells = _split_into_subcells(points)
    subcell_pairs = checkpoint_reliably(
        _find_neighboring_subcells(subcells, cell_size, radius)
    )
    edge_key = ["group", "node", "other_node"]
    edges = subcell_pairs.filter("is_close").select(edge_key).distinct()
    if not subcell_pairs.filter("NOT is_close").isEmpty():
        probes = _probes(
            join_lookup(subcell_pairs, edges, edge_key, "left_anti"), members, radius
        )
        targets = members.selectExpr(
            f"struct({', '.join(_PART)}) AS home", *COORDINATE_COLUMNS
        )
        join_condition = F.expr(
            "struct(group, other_node, other_part) = other_home"
        ) & (great_circle_distance("other_") <= radius)
        edges = edges.union(
            probes.join(_with_other_prefix(targets), join_condition, "left_semi")
            .select(edge_key)
            .distinct()
        )
    components = connected_components(
        edges.toDF("group", "node", "other")
    ).withColumnRenamed("group", group)
    return join_lookup(indexed, components, [group, "node"], "left").selectExpr(
        *locations.columns, "coalesce(component, node) AS cluster"
    )


def _split_into_subcells(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the points with their subcell ID (``part``), and a summary of each subcell.

    Each summary holds a bounding box and a representative point. Oversized subcells are
    recursively subdivided by a grid over their bounding box.
    """
    members = points.selectExpr("*", "'' AS part")
    is_oversized = f"size > {_BLOCK_ROWS} AND width > {_ROUNDING_SLACK}D"
    splits_per_axis = f"ceil(sqrt(size / {_BLOCK_ROWS}))"
    child_indices = ", ".join(
        f"string(floor(({axis} - low_{axis}) / width * {splits_per_axis}))"
        for axis in AXES
    )
    while True:
        members = checkpoint_reliably(members)
        subcells = checkpoint_reliably(
            _compute_bounding_boxes(
                members, _PART, F.min(F.struct(*COORDINATE_COLUMNS)).alias("example")
            )
        )
        if subcells.filter(is_oversized).isEmpty():
            return members, subcells.select("*", "example.*").drop("example")
        members = join_lookup(members, subcells.filter(is_oversized), _PART, "left")
        members = members.selectExpr(
            *points.columns, f"concat_ws(' ', part, {child_indices}) AS part"
        )


def _find_neighboring_subcells(
    subcells: DataFrame, side: float, radius: float
) -> DataFrame:
    """Find pairs of subcells in different cells whose bounding boxes are within ``radius``.

    ``is_close`` is true when their representative points are also within the radius.
    """
    padded_radius = radius + _ROUNDING_SLACK
    neighbor_offsets = ", ".join(
        f"({x}, {y}, {z}, {_cell_id_offset(x, y, z)}L)"
        for x, y, z in itertools.product(range(-2, 3), repeat=3)
        if _cell_id_offset(x, y, z) > 0
    )
    cell_start = f"(floor(low_{{a}} / {side}D) + step_{{a}}) * {side}D"
    cell_distance = _vector_norm_expr(
        f"greatest({cell_start} - high_{{a}}, low_{{a}} - {cell_start} - {side}D, 0)"
    )
    box_distance = _vector_norm_expr(
        "greatest(other_low_{a} - high_{a}, low_{a} - other_high_{a}, 0)"
    )
    return (
        subcells.selectExpr(
            "*", f"inline(array({neighbor_offsets})) AS (step_x, step_y, step_z, step)"
        )
        .filter(f"{cell_distance} <= {padded_radius}D")
        .selectExpr(*subcells.columns, "node + step AS other_node")
        .join(_with_other_prefix(subcells, "group"), ["group", "other_node"])
        .filter(f"{box_distance} <= {padded_radius}D")
        .withColumn("is_close", great_circle_distance("other_") <= radius)
    )


def _probes(doubtful: DataFrame, members: DataFrame, radius: float) -> DataFrame:
    """Pair each point with the unresolved neighboring subcells whose bounding box is within ``radius``."""
    bound_columns = [
        f"other_{bound}_{axis}" for bound in ("low", "high") for axis in AXES
    ]
    box_distance = _vector_norm_expr(
        "greatest(other_low_{a} - {a}, {a} - other_high_{a}, 0)"
    )
    return (
        members.join(
            doubtful.select(*_PART, "other_node", "other_part", *bound_columns), _PART
        )
        .filter(f"{box_distance} <= {radius + _ROUNDING_SLACK}D")
        .select("group", "node", "other_node", "other_part", *COORDINATE_COLUMNS)
    )
