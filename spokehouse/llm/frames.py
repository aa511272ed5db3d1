"""DataFrame and column helpers shared by the text operators. None of them runs Python on executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.rows import join_lookup
from spokehouse.session import Materializer

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


def document_key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text, wide enough to make accidental collisions negligible in any corpus."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``(node, group)`` for each endpoint of the ``(node, other)`` edges; ``group`` is a member's id.

    Uses randomised contraction (Bögeholz et al., "In-database connected component analysis",
    2020): each node is mapped to the lowest-hashing node among itself and its neighbours, until no
    edges remain. The number of rounds is logarithmic in the graph size, regardless of its diameter.
    """
    mappings = []
    edges = materialize(edges.filter("node != other").select("node", "other"))
    while not edges.isEmpty():
        # Reusing the same hash order for two rounds fully contracts any star graph.
        priority = F.xxhash64("choice", F.lit(len(mappings) // 2))
        endpoints = F.explode(F.array("node", "other"))
        candidates = edges.withColumn("choice", endpoints).select(
            endpoints.alias("node"), "choice"
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min_by("choice", priority).alias("group"))
        )
        mappings.append(mapping)
        for _ in ("node", "other"):
            edges = join_lookup(edges, mapping, ["node"]).selectExpr(
                "other AS node", "group AS other"
            )
        canonical_edges = edges.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = materialize(canonical_edges.filter("node != other").distinct())

    components = (
        mappings.pop() if mappings else edges.selectExpr("node", "other AS group")
    )
    for mapping in reversed(mappings):
        next_mapping = components.selectExpr("node AS group", "group AS later")
        components = join_lookup(mapping, next_mapping, ["group"], "left").selectExpr(
            "node", "coalesce(later, group) AS group"
        )
    return components
