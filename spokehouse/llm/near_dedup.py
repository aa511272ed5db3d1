"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Two texts are joined by an edge if they share an LSH band of consistent weighted samples and their weighted
Jaccard similarity meets the threshold on either TF-IDF or raw counts. TF-IDF alone would split large
clusters: the more duplicates there are, the lower the weight of their shared text relative to their edits.

Clusters are the connected components of this graph. No edges are dropped to limit the work, and candidate
pairs are never materialised as rows:

1. Exact duplicates collapse into one *node*. A node with too much weight in shingles unique to it
   can't meet the threshold with any other node, so it is pruned before sampling.
2. Each node is compared with its representative (``home``), the most typical node it shares a band with.
   Nodes that match the same representative are already connected (``settled``) and aren't compared pairwise.
3. All remaining nodes that share a band are compared. They are partitioned into *tiles* of bounded size,
   and the unit of work is a *cell*: the colliding nodes from a pair of tiles.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    row_sums,
    run_offsets,
    to_binary,
)
from spokehouse.llm.blocks import (
    block_bytes,
    bucket_count,
    aggregate_corpus_counts,
    apply_per_block,
    iter_numbered_blocks,
    materialize_blocks,
    select_texts,
)
from spokehouse.llm.frames import find_connected_components, digest, text_or_empty
from spokehouse.llm.weighted_minhash import (
    ROUNDING_TOLERANCE,
    WeightedMinHashSampler,
    Shingles,
    build_shingles,
    find_spanning_edges,
)
from spokehouse.operators.rows import join_lookup
from spokehouse.session import Materializer, materialized, work_folder, workspace

# The high bits of a shingle hash select its bucket; this many low bytes identify it within the bucket.
_KEY_BYTES = 6
# Tile sizing: block bytes budgeted per shingle, and the minimum shingle count charged for a node.
_BYTES_PER_TILE_SHINGLE = 64
_LEAST_NODE_SIZE = 128
_VECTORS_SCHEMA = """node binary, size long, total double, shared double, rarity double, bands array<long>,
              shingles binary, weights binary, total_count double, shared_count double, counts binary"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings. The defaults miss 1 in 20,000 pairs at a similarity of 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for every row; ``class_id`` is the cluster's smallest id.

    Text is split on whitespace and lower-cased. A shingle's weight is its count in the text times
    ``1 + ln((1 + N) / (1 + n))``, where ``n`` of the ``N`` distinct texts contain it, so exact duplicates
    don't affect the weights. Texts are also near-duplicates if they meet the threshold on raw counts,
    which is independent of the rest of the corpus.

    Texts shorter than one shingle match only if their words are identical; null, empty and blank texts
    form one cluster. Exactly one row per cluster is kept, even when rows are repeated, and null ids
    rank last.
    """
    return _cluster_documents(docs, similarity).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps from each cluster, with all its columns.

    Ties between rows with the same id and text go to the row whose JSON representation sorts first.
    """
    join_keys = ["doc_id", "node"]
    kept_keys = materialized(
        _cluster_documents(docs, similarity)
        .groupBy(join_keys)
        .agg(F.max("kept").alias("kept"), F.count("*").alias("repeats"))
        .filter("kept")
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(text_or_empty()).alias("node"),
        F.struct("*").alias("row"),
    )
    deduplicated = join_lookup(
        rows, kept_keys.filter("repeats = 1").select(join_keys), join_keys, "left_semi"
    )
    duplicate_keys = kept_keys.filter("repeats > 1").select(join_keys)
    if not duplicate_keys.isEmpty():
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        deduplicated = deduplicated.unionByName(
            join_lookup(rows, duplicate_keys, join_keys, "left_semi")
            .groupBy(join_keys)
            .agg(first_row)
        )
    return deduplicated.select("row.*")


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    with workspace(spark) as materialize:
        with work_folder(spark) as folder:
            blocks = _materialize_texts(docs, folder)
            rows = materialize(
                blocks.select(
                    "block",
                    "doc_id",
                    "node",
                    F.monotonically_increasing_id().alias("row"),
                )
            )
            node_blocks = materialize(
                rows.groupBy("node").agg(F.min("block").alias("block"))
            )
            vectors = materialize(
                _build_vectors(blocks.drop("doc_id"), node_blocks, similarity)
            )
        components = find_connected_components(
            _find_similarity_edges(vectors, similarity.threshold, materialize),
            materialize,
        )
        clustered_rows = materialized(
            join_lookup(rows.drop("block"), components, ["node"], "left").withColumn(
                "group", F.coalesce("group", "node")
            )
        )
    first_row = F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "node", "row")
    ).alias("first")
    clusters = clustered_rows.groupBy("group").agg(
        first_row, F.count("*").alias("class_size")
    )
    return join_lookup(clustered_rows, clusters, ["group"]).selectExpr(
        "doc_id",
        "node",
        "first.doc_id AS class_id",
        "class_size",
        "row = first.row AS kept",
    )


def _materialize_texts(docs: DataFrame, folder: str) -> DataFrame:
    block_size = block_bytes(docs.sparkSession)

    def assign_block_ids(batches):
        for block_id, rows in iter_numbered_blocks(batches, block_size):
            yield rows.append_column("block", pa.repeat(block_id, len(rows)))

    texts = select_texts(docs, digest(text_or_empty()).alias("node"))
    return materialize_blocks(
        texts.mapInArrow(
            assign_block_ids, "doc_id long, text string, node binary, block long"
        ),
        folder,
    )


def _build_vectors(
    blocks: DataFrame, node_blocks: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the weighted shingles and band keys of every node that could have a near-duplicate.

    ``node_blocks`` assigns each node to one of the blocks containing its text. Document frequencies
    are aggregated across all nodes in a single request/response exchange.
    """
    buckets = bucket_count(blocks, block_bytes(blocks.sparkSession))
    num_nodes = node_blocks.count()

    def build_node_shingles(block: pa.Table, nodes: pa.Array) -> Shingles:
        texts = block["text"].take(pc.index_in(nodes, block["node"]))
        return build_shingles(texts.combine_chunks(), similarity.shingle_words)

    def request_counts(block: pa.Table, assigned_nodes: pa.Table) -> pa.Table:
        return _build_count_requests(
            block["block"][0].as_py(),
            build_node_shingles(block, assigned_nodes["node"]),
            buckets,
        )

    def vectorize_block(block: pa.Table, counts_and_nodes: pa.Table) -> pa.Table:
        nodes = counts_and_nodes["node"].drop_null()
        doc_freqs, _ = from_binary(
            counts_and_nodes.select(["bucket", "totals"])
            .drop_null()
            .sort_by("bucket")["totals"],
            np.int64,
        )
        return _build_block_vectors(
            nodes, build_node_shingles(block, nodes), doc_freqs, num_nodes, similarity
        )

    requests = apply_per_block(
        blocks,
        node_blocks,
        request_counts,
        "block long, bucket int, keys binary, counts binary",
    )
    counts_and_nodes = aggregate_corpus_counts(requests, _unpack_keys).unionByName(
        node_blocks, allowMissingColumns=True
    )
    return apply_per_block(blocks, counts_and_nodes, vectorize_block, _VECTORS_SCHEMA)


def _build_count_requests(block_id: int, shingles: Shingles, buckets: int) -> pa.Table:
    bucket_ids = ((shingles.hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)
    offsets = run_offsets(bucket_ids)
    low_bytes = (
        shingles.hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    )
    return pa.table(
        {
            "block": pa.repeat(block_id, len(offsets) - 1),
            "bucket": bucket_ids[offsets[:-1]],
            "keys": to_binary(low_bytes.ravel(), offsets * _KEY_BYTES),
            "counts": to_binary(np.bincount(shingles.slots).astype(np.int32), offsets),
        }
    )


def _unpack_keys(keys: pa.ChunkedArray) -> pa.Array:
    low_bytes = from_binary(keys)[0].reshape(-1, _KEY_BYTES)
    return pa.array(
        np.pad(low_bytes, ((0, 0), (0, 8 - _KEY_BYTES))).view(np.uint64).ravel()
    )


def _build_block_vectors(
    nodes: pa.ChunkedArray,
    shingles: Shingles,
    doc_freqs: np.ndarray,
    num_nodes: int,
    similarity: SimilarityConfig,
) -> pa.Table:
    """Build one block's vectors, given each shingle's document frequency across all ``num_nodes`` nodes."""
    doc_freqs = doc_freqs[shingles.slots]
    offsets = shingles.bounds
    weights = (
        shingles.frequencies * (1 + np.log((1 + num_nodes) / (1 + doc_freqs)))
    ).astype(np.float32)
    total_weight = row_sums(weights, offsets)
    shared_weight = row_sums(weights * (doc_freqs > 1), offsets)
    counts = shingles.frequencies.astype(np.float32)
    total_count = row_sums(counts, offsets)
    shared_count = row_sums(counts * (doc_freqs > 1), offsets)
    # The fraction of a text's weight in shingles shared with other texts is an upper bound on its similarity.
    is_candidate = (
        np.maximum(shared_weight / total_weight, shared_count / total_count)
        >= similarity.threshold - ROUNDING_TOLERANCE
    )
    shingle_mask = np.repeat(is_candidate, np.diff(offsets))
    sizes = np.diff(offsets)[is_candidate]
    hashes = shingles.hashes[shingles.slots[shingle_mask]]
    candidate_offsets = lengths_to_offsets(sizes)
    weights, counts = weights[shingle_mask], counts[shingle_mask]
    sampler = WeightedMinHashSampler(similarity.bands, similarity.rows)
    bands = [
        np.concatenate(
            [
                sampler.band_keys(hashes[start:stop], weighting[start:stop])
                for weighting in (weights, counts)
            ]
        )
        for start, stop in zip(candidate_offsets, candidate_offsets[1:])
    ]
    return pa.table(
        {
            "node": nodes.filter(is_candidate),
            "size": np.maximum(sizes, _LEAST_NODE_SIZE),
            "total": total_weight[is_candidate],
            "shared": shared_weight[is_candidate],
            "rarity": (total_weight / total_count)[is_candidate],
            "bands": pa.array(bands, pa.list_(pa.int64())),
            "shingles": to_binary(hashes, candidate_offsets),
            "weights": to_binary(weights, candidate_offsets),
            "total_count": total_count[is_candidate],
            "shared_count": shared_count[is_candidate],
            "counts": to_binary(counts, candidate_offsets),
        }
    )


def _find_similarity_edges(
    vectors: DataFrame, threshold: float, materialize: Materializer
) -> DataFrame:
    verify = partial(_verify_candidates, vectors=vectors, threshold=threshold)
    band_members = vectors.select(
        "node", "size", "rarity", F.explode("bands").alias("band")
    )
    # The text that others were copied from has the most common shingles, and therefore the lowest mean IDF.
    band_representatives = band_members.groupBy("band").agg(
        F.min(F.struct("rarity", "node")).alias("hub"), F.count("*").alias("count")
    )
    assigned_nodes = materialize(
        join_lookup(band_members, band_representatives.filter("count > 1"), ["band"])
        .groupBy("node", "size")
        .agg(F.min("hub")["node"].alias("home"), F.collect_list("band").alias("bands"))
    )
    representative_edges = materialize(
        verify(_assign_representative_cells(assigned_nodes))
    )
    is_connected = F.col("other").isNotNull() | (F.col("node") == F.col("home"))
    flagged_nodes = materialize(
        assigned_nodes.join(representative_edges, "node", "left")
        .withColumn("settled", is_connected)
        .drop("other")
    )
    return representative_edges.union(verify(_assign_remaining_cells(flagged_nodes)))


def _assign_tiles(nodes: DataFrame, group_col: str) -> DataFrame:
    """Hash-partition each group into tiles, adding the group's tile count (``tiles``) and the node's ``tile``."""
    tile_size = max(
        block_bytes(nodes.sparkSession) // _BYTES_PER_TILE_SHINGLE, 2 * _LEAST_NODE_SIZE
    )
    tile_counts = nodes.groupBy(group_col).agg(
        F.ceil(F.sum("size") / tile_size).alias("tiles")
    )
    return join_lookup(nodes, tile_counts, [group_col]).withColumn(
        "tile", F.pmod(F.xxhash64("node"), "tiles")
    )


def _assign_representative_cells(nodes: DataFrame) -> DataFrame:
    """Create one cell per tile of a representative's nodes, replicating the representative on the left side."""
    members = _assign_tiles(nodes.filter("node != home"), "home").withColumn(
        "cell", F.xxhash64("home", "tile")
    )
    sides_sql = "struct(node AS node, false AS left, true AS right), struct(home AS node, true AS left, false AS right)"
    return members.selectExpr("cell", f"inline(array({sides_sql}))").distinct()


def _assign_remaining_cells(nodes: DataFrame) -> DataFrame:
    """Assign each node to one cell per tile of every group it shares a band with.

    Nodes are grouped by ``(home, settled)``. A group is compared with itself only if ``settled`` is false.
    """
    tiled = _assign_tiles(
        nodes.withColumn("group", F.xxhash64("home", "settled")), "group"
    )
    band_members = tiled.withColumn("band", F.explode("bands"))
    band_groups = band_members.selectExpr(
        "band", "group AS met", "tiles AS met_tiles"
    ).distinct()
    return (
        join_lookup(band_members, band_groups, ["band"])
        .filter("group != met OR NOT settled")
        .selectExpr("node", "xxhash64(group, tile) AS own", "met", "met_tiles")
        .distinct()
        .selectExpr(
            "node", "own", "met", "explode(sequence(0, met_tiles - 1)) AS met_tile"
        )
        .withColumn("theirs", F.xxhash64("met", "met_tile"))
        .selectExpr(
            "xxhash64(least(own, theirs), greatest(own, theirs)) AS cell",
            "node",
            "own <= theirs AS left",
            "own >= theirs AS right",
        )
    )


def _verify_candidates(
    seats: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    cells = join_lookup(seats, vectors.drop("size", "rarity"), ["node"]).groupBy("cell")
    return cells.applyInArrow(
        lambda cell: find_spanning_edges(cell, threshold), "node binary, other binary"
    )
