"""64-bit SimHash fingerprints (Charikar, 2002) and pigeonhole blocking for near-duplicate detection
(Manku et al., 2007), using built-in Spark functions."""

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS, _HALF = 64, 32
_SIGN = 1 << 63
_ONES = 1 + (1 << _HALF)
_FIELD_ONES = 0x1111_1111_1111_1111
# The largest count a 4-bit field can hold without overflowing into the sign bit.
_VOTE_BATCH_SIZE = 7
# Comparing a fingerprint with this many others costs about as much as shuffling it once more.
_BUCKET_LOAD = 64


def compute_fingerprints(df: DataFrame) -> DataFrame:
    """Replace the ``words`` column with its SimHash fingerprint, ``print``.

    ``words`` must be non-empty and functionally dependent on the other columns. Each bit is a majority
    vote over that bit of the distinct word hashes. When their count is even, a tie-breaking vote is
    derived from the minimum hash. Duplicate rows collapse into one.
    """
    key_cols = [name for name in df.columns if name != "words"]
    hashes = F.col("hashes")
    with_tiebreaker = F.array_append(hashes, F.xxhash64(F.array_min(hashes)))
    # Count bits in parallel with counters packed into a long (SWAR): first per batch of votes in 4-bit
    # fields, then across all batches in the two 32-bit halves.
    vote_batches = (
        df.withColumn(
            "hashes",
            F.array_distinct(F.transform("words", lambda word: F.xxhash64(word))),
        )
        .withColumn(
            "hashes", F.when(F.size(hashes) % 2 == 0, with_tiebreaker).otherwise(hashes)
        )
        .selectExpr(
            *key_cols,
            "hashes",
            f"explode(sequence(0, size(hashes) - 1, {_VOTE_BATCH_SIZE})) AS first",
        )
        .selectExpr(
            *key_cols,
            f"least(size(hashes) - first, {_VOTE_BATCH_SIZE}) AS votes",
            *(
                f"coalesce(get(hashes, first + {vote}), 0) AS vote_{vote}"
                for vote in range(_VOTE_BATCH_SIZE)
            ),
        )
    )
    fields = (
        " + ".join(
            f"(shiftright(vote_{vote}, {bit}) & {_FIELD_ONES})"
            for vote in range(_VOTE_BATCH_SIZE)
        )
        for bit in range(4)
    )
    batch_counts = vote_batches.selectExpr(
        *key_cols,
        "votes",
        *(f"{total} AS fields_{bit}" for bit, total in enumerate(fields)),
    )
    bit_counts = [
        F.expr(
            f"sum(shiftright(fields_{bit % 4}, {bit - bit % 4}) & {15 * _ONES}) AS ones_{bit}"
        )
        for bit in range(_HALF)
    ]
    # Adding this bias sets bit 30 of each half if and only if its count is a majority.
    bias = F.expr(f"({2**30 - 1} - shiftright(sum(votes), 1)) * {_ONES} AS lift")
    majority_bits = (
        f"shiftleft(shiftright(ones_{bit} + lift, 30) & {_ONES}, {bit})"
        for bit in range(_HALF)
    )
    return (
        batch_counts.groupBy(key_cols)
        .agg(bias, *bit_counts)
        .selectExpr(*key_cols, f"{' | '.join(majority_bits)} AS print")
    )


def pigeonhole_masks(distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within the given Hamming ``distance`` match under at least one.

    The bits are split into blocks, and each mask omits ``distance`` blocks. The number of blocks doesn't
    affect which pairs are found; it grows with ``num_fingerprints`` to limit false-positive candidates.
    """
    if not 0 <= distance <= 6:
        raise ValueError("distance must be between 0 and 6")
    num_blocks = distance + 1
    while _BITS * (num_blocks - distance) / num_blocks < math.log2(
        num_fingerprints / _BUCKET_LOAD + 1
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(selected) ^ _SIGN) - _SIGN
        for selected in combinations(block_masks, num_blocks - distance)
    ]
