"""Connected components of graphs of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.kernels import find_local_components
from spokehouse.operators.rows import join_lookup
from spokehouse.session import checkpoint_reliably, max_group_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``(group, node, other)`` edges with the smallest node ID in its ``component``.

    ``group`` is a string that identifies an independent graph; node IDs are integers. Edges are
    sorted and split into chunks of bounded size, and each chunk is contracted independently. A
    node that appears in several chunks links their local components, and those links form a
    smaller graph that is solved recursively. When adjacent nodes have similar IDs, few edges
    remain after one pass.
    """
    chunk_size = max_group_rows(edges.sparkSession)
    sort_columns = ["group", "node", "other"]
    canonical_edges = edges.selectExpr(
        "group", "least(node, other) AS node", "greatest(node, other) AS other"
    )
    local_roots = checkpoint_reliably(
        canonical_edges.repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
        .mapInPandas(
            lambda batches: find_local_components(batches, chunk_size),
            "group string, node bigint, root bigint",
        )
    )
    labels = local_roots.groupBy("group", "node").agg(F.min("root").alias("component"))
    cross_chunk_edges = checkpoint_reliably(
        local_roots.join(labels, ["group", "node"])
        .where("root != component")
        .selectExpr("group", "component AS node", "root AS other")
        .distinct()
    )
    if cross_chunk_edges.isEmpty():
        return labels
    merged_labels = connected_components(cross_chunk_edges).selectExpr(
        "group", "node AS component", "component AS merged"
    )
    return join_lookup(
        labels, merged_labels, ["group", "component"], "left"
    ).selectExpr("group", "node", "coalesce(merged, component) AS component")
