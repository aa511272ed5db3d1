"""Pigeonhole filtering to find lines with high edit similarity, using only built-in Spark functions.

``k`` edits split a line into at most ``k + 1`` unchanged segments, so similar lines share a block
(a character n-gram) at roughly the same offset.

Lines under 40 characters emit every block, sized so that at least one stays intact: no pair is missed.
Nearly all longer lines share blocks that small, so they emit only the larger blocks with the lowest
hashes, a sample that is consistent across similar lines. If a fraction ``s`` of the blocks stays intact,
the false-negative rate is about ``(1 - s) ** 32``. Replacing a quarter of the words leaves about a third
intact. Scattered single-character edits leave far fewer, and none if they touch every block.

In a large corpus most block matches are false positives, so each line carries a 256-bit *sketch* that
prunes them without reading the text. Under 40 characters it encodes character counts, which gives a
guaranteed lower bound on edit distance. For longer lines it encodes sampled half-blocks, which stay intact
far more often than full blocks; a pair is pruned if its sketches overlap little more than by chance.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.rows import with_columns_evaluated_once

_MAX_LINE_LENGTH = 2**31 - 1
# (min, max) length of the longer line in a pair. Sampled ranges also specify the block size.
_EXACT_LENGTH_RANGES = ((1, 9), (10, 39))
_SAMPLED_LENGTH_RANGES = ((40, 63, 8), (64, 159, 12), (160, _MAX_LINE_LENGTH, 16))
_SAMPLED_BLOCKS = 32
# Bucket collisions only add comparisons, and shorter bucket ids are cheaper to shuffle.
_BUCKET_BITS = 40
# The rest of a block's 64 bits store its offset. Larger offsets are clamped, which also only adds comparisons.
_OFFSET_BITS = 64 - _BUCKET_BITS
_MAX_OFFSET = 2**_OFFSET_BITS - 1
_ROUNDING_TOLERANCE = 1e-9
SKETCH = tuple(f"sketch_{word}" for word in range(4))
_SKETCH_BITS = 64 * len(SKETCH)
# Approximate number of half-blocks sampled into a sketch, which leaves more than half of its bits unset.
_SKETCHED_LENGTH = 144


def allowed_edits(
    length: Column, other_length: Column, min_similarity: float
) -> Column:
    return F.floor(
        (1 - min_similarity) * F.greatest(length, other_length) + _ROUNDING_TOLERANCE
    ).cast("int")


def pigeonhole_blocks(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Replace ``text`` with ``(length, size, short_text, blocks, *SKETCH)``; the other columns must identify it.

    Each line gets a row for its own length range and for any range that could contain a similar, longer line.
    ``blocks`` is a sorted array of packed blocks of that ``size``, unpacked by ``explode_blocks``. ``short_text`` holds
    the text in ranges where it is barely larger than the sketch. Needs no shuffle if ``texts`` is bucketed by another column.
    """
    ranges = [
        (*lengths, _guaranteed_match_length(*lengths, min_similarity), True)
        for lengths in _EXACT_LENGTH_RANGES
    ]
    ranges += [(*sampled_range, False) for sampled_range in _SAMPLED_LENGTH_RANGES]
    range_rows = F.inline(
        F.array(*(F.struct(*map(F.lit, values)) for values in ranges))
    )
    length, min_length, size, is_exact, offset, rank = map(
        F.col, ("length", "shortest", "size", "sure", "offset", "rank")
    )
    num_blocks = length + 3 - size
    can_match_range = (length <= F.col("longest")) & (
        min_length - length <= allowed_edits(length, min_length, min_similarity)
    )

    def hash_ngram(num_chars: Column, *extra_cols: Column) -> Column:
        return F.xxhash64(
            F.substring("padded", 4 * offset + 1, 4 * num_chars), *extra_cols
        )

    def is_sampled(target_count: int) -> Column:
        return is_exact | (
            F.shiftrightunsigned(rank, 32) * num_blocks < target_count * 2**32
        )

    lines = (
        with_columns_evaluated_once(texts, {"length": F.length("text")})
        .select("*", range_rows.alias("shortest", "longest", "size", "sure"))
        .filter(can_match_range & (num_blocks > 0))
    )
    text_cols = {
        # UTF-32 is fixed-width, so a block can be sliced without scanning the preceding text.
        "padded": F.encode(F.concat(F.lit(" "), "text", F.lit(" ")), "UTF-32"),
        "short_text": F.when(
            F.col("longest") <= _SAMPLED_LENGTH_RANGES[0][1], F.col("text")
        ),
    }
    half_size = F.shiftright(size, 1)
    offsets = F.sequence(
        F.lit(0), F.when(is_exact, length + 1).otherwise(length + 2 - half_size)
    )
    # Give each occurrence of a character an id (first "a", second "a", ...). An edit removes at most one id.
    character = F.substring("short_text", offset + 1, F.lit(1))
    occurrence_id = (
        8 * F.ascii(character)
        + offset
        - F.length(F.replace(F.left("short_text", offset), character))
    )
    sketch_bit = (
        F.when(~is_exact, rank)
        .when(offset < length, occurrence_id)
        .bitwiseAND(_SKETCH_BITS - 1)
        .cast("int")
    )
    is_emitted = is_sampled(_SAMPLED_BLOCKS) & (offset < num_blocks)
    block = F.shiftleft(hash_ngram(size, min_length), _OFFSET_BITS).bitwiseOR(
        F.least(offset, F.lit(_MAX_OFFSET))
    )
    group_cols = [
        *(name for name in texts.columns if name != "text"),
        "length",
        "shortest",
        "size",
        "short_text",
    ]
    # Rank each block by its first half, so one hash per character samples both blocks and half-blocks.
    ngrams = (
        with_columns_evaluated_once(lines, text_cols)
        .withColumn("offset", F.explode(offsets))
        .withColumn("rank", hash_ngram(half_size))
        .filter(is_sampled(_SKETCHED_LENGTH))
        .select(
            *group_cols,
            sketch_bit.alias("mark"),
            F.when(is_emitted, block).alias("offered"),
        )
    )
    sketch_aggs = (
        F.expr(
            f"bit_or(IF(shiftright(mark, 6) = {word}, shiftleft(1L, mark), 0)) AS {name}"
        )
        for word, name in enumerate(SKETCH)
    )
    return (
        ngrams.groupBy(group_cols)
        .agg(F.sort_array(F.collect_list("offered")).alias("blocks"), *sketch_aggs)
        .drop("shortest")
    )


def explode_blocks(lines: DataFrame) -> DataFrame:
    """Explode the ``blocks`` from ``pigeonhole_blocks`` into one row each, with ``index``, ``bucket`` and ``offset``."""
    block = F.col("offered")
    unpacked_cols = {
        "bucket": F.shiftrightunsigned(block, _OFFSET_BITS),
        "offset": block.bitwiseAND(_MAX_OFFSET),
    }
    exploded = lines.select("*", F.posexplode("blocks").alias("index", "offered"))
    return exploded.withColumns(unpacked_cols).drop("blocks", "offered")


def sketch_distance() -> Column:
    return sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in SKETCH
    )


def is_candidate_pair(min_similarity: float, min_correlation: Column | float) -> Column:
    """Return whether two lines sharing a block pass the filters. The second line's columns are prefixed ``other_``.

    The length differences before and after the block must fit within the allowed edits. Sampled sketches must
    correlate by at least ``min_correlation`` beyond what that block explains. Short texts get a Levenshtein check.
    """
    length = F.col("length")
    other_length = F.col("other_length")
    size = F.col("size")
    max_length = F.greatest(length, other_length)
    max_edits = allowed_edits(length, other_length, min_similarity)
    offset_diff = F.col("offset") - F.col("other_offset")
    is_aligned = (
        F.abs(offset_diff) + F.abs(length - other_length - offset_diff) <= max_edits
    )

    bits, other_bits = (
        sum(F.bit_count(prefix + name) for name in SKETCH) for prefix in ("", "other_")
    )
    shared_bits = sum(
        F.bit_count(F.col(name).bitwiseAND(F.col(f"other_{name}"))) for name in SKETCH
    )
    denominator = F.sqrt(
        bits * (_SKETCH_BITS - bits) * other_bits * (_SKETCH_BITS - other_bits)
    )
    is_correlated = (
        _SKETCH_BITS * shared_bits - bits * other_bits
        >= (min_correlation + size / 2 / max_length) * denominator
    )

    # Among the longer line's non-overlapping blocks, an intact one is preceded by no more edits than blocks.
    offset = F.when(length >= other_length, F.col("offset")).otherwise(
        F.col("other_offset")
    )
    is_valid_segment = (F.abs(offset_diff) * size <= offset) & (offset % size == 0)
    within_bound = is_valid_segment & (
        F.greatest(bits, other_bits) - shared_bits <= max_edits
    )

    text = F.col("short_text")
    other_text = F.col("other_short_text")
    passes_levenshtein = text.isNull() | (
        F.call_function("levenshtein", text, other_text, max_edits) >= 0
    )
    is_exact = max_length <= _EXACT_LENGTH_RANGES[-1][1]
    return (
        is_aligned
        & F.when(is_exact, within_bound).otherwise(is_correlated)
        & passes_levenshtein
    )


def _guaranteed_match_length(
    min_length: int, max_length: int, min_similarity: float
) -> int:
    """Return the longest substring length guaranteed to stay intact for space-padded lines in this length range."""
    edits_by_length = {
        length: math.floor((1 - min_similarity) * length + _ROUNDING_TOLERANCE)
        for length in range(min_length, max_length + 1)
    }
    return min(
        math.ceil((length + 2 - max_edits) / (max_edits + 1))
        for length, max_edits in edits_by_length.items()
    )
