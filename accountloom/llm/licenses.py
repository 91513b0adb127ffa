"""License notice detection using only built-in DataFrame functions.

Texts are tokenized into three-word shingles. A window of a few shingles slides over each document,
with enough overlap that any *piece* of a template (a slightly shorter run of its shingles) falls
entirely within one window. Windows and pieces are hashed with banded MinHash LSH, and a band
collision makes the template a candidate. Candidates are then verified by containment: the fraction
of the template's shingles that occur in the text at that position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountloom.functions.lookups import sql_constant
from accountloom.llm.license_templates import LICENSES, USAGES, License
from accountloom.operators.groups import first_per_key
from accountloom.operators.joins import stack

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-6

_SLACK = 4
"""Tolerance, in words, for the position of a notice, e.g. to allow for inserted words."""


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters: piece and window sizes in shingles, and MinHash rows per band."""

    piece: int
    window: int
    rows: int
    miss_probability: float = MISS_PROBABILITY

    @property
    def stride(self) -> int:
        """Window step that guarantees every piece of a text falls within some window."""
        return self.window - self.piece + 1

    @property
    def bands(self) -> int:
        """Bands needed to match a piece to its enclosing window within ``miss_probability``."""
        band_miss_prob = 1 - (self.piece / self.window) ** self.rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )


# Templates shorter than a piece are looked up by individual shingles, which always collide.
_LONG = BandingConfig(piece=3, window=4, rows=2)
_SHORT = BandingConfig(piece=1, window=1, rows=1)


def find_notices(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the best match for each license in each document.

    The output columns are ``(doc_id, license, usage, containment, near_word)``. Words are
    lowercased runs of letters and digits. ``containment`` is the fraction of a template's shingles
    found in one excerpt, and ``near_word`` is the start offset, accurate to a few words. Ties go to
    the earliest position. Templates shorter than three words never match.
    """
    templates = _build_templates_df(docs.sparkSession, licenses)
    tokenized = docs.select("doc_id", _tokenize("text").alias("words"))
    is_long = F.size("words") - SHINGLE_WORDS + 1 >= _LONG.piece
    candidates = stack(
        [
            _find_candidate_excerpts(tokenized, templates.filter(is_long), _LONG),
            _find_candidate_excerpts(tokenized, templates.filter(~is_long), _SHORT),
        ]
    )
    lookup = templates.select(
        "wording", "license", "usage", _shingles("words").alias("shingles")
    )
    matched_shingles = F.array_intersect("shingles", _shingles("excerpt"))
    verified = (
        candidates.distinct()
        .join(F.broadcast(lookup), "wording")
        .withColumn("containment", F.size(matched_shingles) / F.size("shingles"))
        .filter(F.col("containment") >= min_containment)
        .select("doc_id", "license", "usage", "containment", "near_word")
    )
    return first_per_key(
        verified, ["doc_id", "license"], [F.desc("containment"), "near_word"]
    )


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the ``licenses``, most restrictive ``usage`` and ``notices`` for each ``doc_id``.

    Related licenses have nearly identical notices, so a match is dropped if there is a better one
    at about the same position. Texts without a notice, including null and empty texts, get empty
    arrays and a null usage. Rows with the same id are treated as one document, other columns are
    ignored, and empty input returns no rows.
    """
    notice = F.struct("license", "usage", "containment", "near_word").alias("notice")
    matches = find_notices(docs, licenses, min_containment).select("doc_id", notice)
    is_better = f"b.containment > a.containment AND abs(b.near_word - a.near_word) <= {2 * _SLACK}"
    ranked_usages = (
        f"array_intersect({sql_constant(list(USAGES[::-1]))}, notices.usage)"
    )
    # A document has at most one notice per license.
    return (
        stack([docs.select("doc_id"), matches])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("notice")).alias("found"))
        .selectExpr(
            "doc_id",
            f"filter(found, a -> NOT exists(found, b -> {is_better})) AS notices",
        )
        .selectExpr(
            "doc_id",
            "notices.license AS licenses",
            f"get({ranked_usages}, 0) AS usage",
            "notices",
        )
    )


def _build_templates_df(spark: SparkSession, licenses: Sequence[License]) -> DataFrame:
    """Build an inline table of the templates, whose size is independent of the input data."""
    templates = [
        (name, usage, text) for name, usage, texts in licenses for text in texts
    ]
    rows = [
        f"({template_id}, {', '.join(map(sql_constant, row))})"
        for template_id, row in enumerate(templates or [("", "", "")])
    ]
    df = spark.sql(f"VALUES {', '.join(rows)}").toDF(
        "wording", "license", "usage", "text"
    )
    return df.withColumn("words", _tokenize("text"))


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words_col: str) -> Column:
    slices = f"transform({words_col}, (word, at) -> slice({words_col}, at + 1, {SHINGLE_WORDS}))"
    ngrams = f"filter({slices}, run -> size(run) = {SHINGLE_WORDS})"
    return F.expr(f"array_distinct(transform({ngrams}, run -> array_join(run, ' ')))")


def _find_candidate_excerpts(
    docs: DataFrame, templates: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return the document ``excerpt`` around each band collision with a template."""
    template_bands = _compute_bands(templates, banding.piece, 1, banding).select(
        "band", "wording", F.col("at").alias("offset"), F.size("words").alias("length")
    )
    # Round the position down so that all collisions with one notice produce the same excerpt.
    return (
        _compute_bands(docs, banding.window, banding.stride, banding)
        .join(F.broadcast(template_bands), "band")
        .selectExpr(
            "*", f"int(greatest(at - offset, 0) div {_SLACK} * {_SLACK}) AS near_word"
        )
        .selectExpr(
            "doc_id",
            "wording",
            "near_word",
            f"slice(words, greatest(near_word - {_SLACK}, 0) + 1, length + {3 * _SLACK}) excerpt",
        )
    )


def _compute_bands(
    df: DataFrame, size: int, stride: int, banding: BandingConfig
) -> DataFrame:
    """Return a row per ``band`` of each ``size``-shingle window, with its word offset in ``at``."""
    last_shingle = f"size(words) - {SHINGLE_WORDS}"
    last_start = f"{last_shingle} - {banding.piece - 1}"
    starts = f"explode(if({last_start} >= 0, sequence(0, {last_start}, {stride}), NULL)) AS at"

    def hash_shingle(offset: int) -> str:
        start = f"least(at + {offset}, {last_shingle})"
        return (
            f"hash({', '.join(f'words[{start} + {i}]' for i in range(SHINGLE_WORDS))})"
        )

    def min_hash(row: int) -> str:
        hashes = [
            f"xxhash64(number * {banding.rows} + {row}, run[{i}])" for i in range(size)
        ]
        return f"least({', '.join(hashes)})" if size > 1 else hashes[0]

    # Plain expressions and generators support whole-stage codegen; higher-order functions do not.
    windows = f"array_repeat(array({', '.join(map(hash_shingle, range(size)))}), {banding.bands})"
    return (
        df.selectExpr("*", starts)
        .selectExpr("*", f"posexplode({windows}) AS (number, run)")
        .selectExpr(
            "*", f"xxhash64({', '.join(map(min_hash, range(banding.rows)))}) AS band"
        )
    )
