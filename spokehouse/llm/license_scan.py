"""Detect licence notices in documents using only built-in Spark functions.

MinHash LSH over sliding windows of each text retrieves candidate templates, which are then verified by
exact containment: the fraction of a template's shingles found in the text. Windows are short because
the shortest notice is a single shingle, which must be a large enough fraction of its window to be
detected. Templates are also split into windows, with a stride of 1. Document text is never shuffled.
"""

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.llm.frames import DOCUMENT_KEY, document_key, text_or_empty
from spokehouse.llm.license_templates import TEMPLATES, Template
from spokehouse.operators.rows import (
    join_lookup,
    bitmap_semi_join,
    with_columns_evaluated_once,
)
from spokehouse.session import materialized

# Maximum template characters indexed and broadcast per pass. Larger template sets take more passes.
_TEMPLATE_CHARS_PER_PASS = 500_000
# Sized so that the product of a shingle hash and a multiplier fits in 63 bits.
_HASH_BITS, _MULTIPLIER_BITS = 40, 23
# Any text collides with a few of a long template's keys by chance. A true match hits 20% or more.
_LEAST_KEY_SHARE = 0.02


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: a window of ``window`` shingles, each ``shingle_words`` words long, every ``stride`` words."""

    shingle_words: int = 3
    window: int = 4
    stride: int = 2
    rows: int = 1
    miss_chance: float = 1e-3

    def __post_init__(self):
        if not 0 < self.stride < self.window:
            raise ValueError("Windows must overlap")

    @property
    def bands(self) -> int:
        """Bands needed to cap the false-negative rate at ``miss_chance`` in the worst case, a one-shingle template."""
        collision_prob = (1 / self.window) ** self.rows
        return math.ceil(math.log(self.miss_chance) / math.log(1 - collision_prob))


def scan(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return one row per (document, template) pair with a containment of at least ``min_containment``.

    The columns are ``doc_id``, the template's ``license``, ``family`` and ``wording``, the
    ``containment``, the match positions ``first_word`` and ``last_word``, and ``closest``, which flags
    the document's highest containment within each family, including ties.

    Text is tokenised into lower-cased runs of letters and digits, so layout and punctuation are ignored.
    Null, empty and unlicensed texts produce no rows. Rows with the same id and text are reported once.
    A template shorter than one shingle never matches.
    """
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    matches = [
        _compute_containment(
            texts, _templates_to_df(docs.sparkSession, batch), banding
        ).filter(F.col("containment") >= min_containment)
        for batch in _batch_templates(templates)
    ]
    max_containment = F.max("containment").over(
        Window.partitionBy(*DOCUMENT_KEY, "family")
    )
    return (
        reduce(DataFrame.union, matches)
        .withColumn("closest", F.col("containment") == max_containment)
        .drop("text_hash")
    )


def _batch_templates(templates: Sequence[Template]) -> Iterator[list[Template]]:
    batch, batch_chars = [], 0
    for template in templates:
        if len(template.text) > _TEMPLATE_CHARS_PER_PASS:
            raise ValueError(
                f"The template of {template.license} is too long for a licence"
            )
        if batch_chars + len(template.text) > _TEMPLATE_CHARS_PER_PASS:
            yield batch
            batch, batch_chars = [], 0
        batch.append(template)
        batch_chars += len(template.text)
    if not batch:
        raise ValueError("There is no template to scan for")
    yield batch


def _templates_to_df(spark: SparkSession, templates: list[Template]) -> DataFrame:
    structs = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in template._asdict().items())
        )
        for template in templates
    ]
    indexed = spark.range(0, 1, 1, 1).select(
        F.posexplode(F.array(*structs)).alias("template", "fields")
    )
    return indexed.select("template", "fields.*")


def _find_candidate_pairs(
    texts: DataFrame, templates: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return the (document, template) pairs that share enough LSH band keys."""
    index = _band_keys(templates, ["template"], banding, stride=1).distinct()
    index = index.withColumn("keys", F.count("*").over(Window.partitionBy("template")))
    return (
        _band_keys(texts, DOCUMENT_KEY, banding, banding.stride)
        .join(F.broadcast(index), "key")
        .groupBy(*DOCUMENT_KEY, "template", "keys")
        .agg(F.count_distinct("key").alias("hits"))
        .filter(F.col("hits") >= _LEAST_KEY_SHARE * F.col("keys"))
        .select(*DOCUMENT_KEY, "template")
    )


def _band_keys(
    texts: DataFrame, id_cols: Sequence[str], banding: BandingConfig, stride: int
) -> DataFrame:
    """Return one LSH ``key`` per window and band. Using ``explode`` keeps this within Spark's codegen."""
    shingles = {
        f"shingle_{offset}": F.when(
            F.col("start") + offset + banding.shingle_words <= F.size("words"),
            F.shiftrightunsigned(
                F.xxhash64(*_shingle(offset, banding)), 64 - _HASH_BITS
            ),
        )
        for offset in range(banding.window)
    }
    windows = _explode_shingle_starts(texts, id_cols, banding, stride).withColumns(
        shingles
    )
    rng = random.Random(0)
    multipliers = [
        [rng.getrandbits(_MULTIPLIER_BITS) | 1 for _ in range(banding.bands)]
        for _ in range(banding.rows)
    ]
    banded = windows.select(
        *id_cols, *shingles, F.explode(F.lit(list(range(banding.bands)))).alias("band")
    )
    min_hashes = [
        F.least(
            *(
                (F.col(name) * F.lit(row)[F.col("band")]).bitwiseAND(2**_HASH_BITS - 1)
                for name in shingles
            )
        )
        for row in multipliers
    ]
    return banded.select(*id_cols, F.xxhash64(*min_hashes).alias("key"))


def _explode_shingle_starts(
    texts: DataFrame, id_cols: Sequence[str], banding: BandingConfig, stride: int
) -> DataFrame:
    """Tokenise each text into ``words`` and emit a row with the ``start`` of every ``stride``-th shingle."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    last_start = F.size("words") - banding.shingle_words
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(stride)))
    return with_columns_evaluated_once(texts, {"words": words}).select(
        *id_cols, "words", F.explode(starts).alias("start")
    )


def _shingle(offset: int, banding: BandingConfig) -> list[Column]:
    return [
        F.col("words")[F.col("start") + (offset + i)]
        for i in range(banding.shingle_words)
    ]


def _compute_containment(
    texts: DataFrame, templates: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return the candidate pairs with their exact containment, computed on shingle text rather than hashes."""
    candidates = materialized(_find_candidate_pairs(texts, templates, banding))
    shingle_text = F.concat_ws(" ", *_shingle(0, banding)).alias("shingle")
    template_cols = ["template", "license", "family", "wording"]
    template_shingles = (
        _explode_shingle_starts(templates, template_cols, banding, 1)
        .select(*template_cols, shingle_text)
        .distinct()
    )
    template_shingles = template_shingles.withColumn(
        "shingles", F.count("*").over(Window.partitionBy("template"))
    )
    scored_pairs = (
        _explode_shingle_starts(
            bitmap_semi_join(texts, candidates, DOCUMENT_KEY), DOCUMENT_KEY, banding, 1
        )
        .select(*DOCUMENT_KEY, "start", shingle_text)
        .join(F.broadcast(template_shingles), "shingle")
        .groupBy(*DOCUMENT_KEY, *template_cols)
        .agg(
            (F.count_distinct("shingle") / F.max("shingles")).alias("containment"),
            F.min("start").alias("first_word"),
            (F.max("start") + banding.shingle_words - 1).alias("last_word"),
        )
    )
    return join_lookup(
        scored_pairs, candidates, [*DOCUMENT_KEY, "template"], "left_semi"
    ).drop("template")
