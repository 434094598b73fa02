"""Lead score thresholds, tiers and related column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum scores for tiers A and B. Anything lower is tier C.
TIER_A_MIN_SCORE = 80
TIER_B_MIN_SCORE = 50

# Tiers that qualify for sales follow-up.
GOOD_TIERS = ("A", "B")

# Assessment fields and their fallback values, used when the model returns no usable response.
FALLBACK_ASSESSMENT = {
    "score": 0,
    "tier": "C",
    "fit_score": 0,
    "intent_score": 0,
    "timing_score": 0,
    "rationale": "Scoring failed",
    "personalization_hook": "",
}
ASSESSMENT_FIELDS = tuple(FALLBACK_ASSESSMENT)
SUB_SCORES = ("fit_score", "intent_score", "timing_score")


def score_to_tier(score: Column) -> Column:
    """Map a score to its tier; null for a null score."""
    return (
        F.when(score >= TIER_A_MIN_SCORE, "A")
        .when(score >= TIER_B_MIN_SCORE, "B")
        .when(score.isNotNull(), "C")
    )


def check_tiers(tiers: Sequence[str]) -> None:
    """Raise ``ValueError`` for an empty tier list, which would silently match no rows."""
    if not tiers:
        raise ValueError("at least one tier is needed")


def in_tiers(tiers: Sequence[str] = GOOD_TIERS) -> Column:
    """Return whether the ``tier`` column exactly matches one of ``tiers``."""
    check_tiers(tiers)
    return F.col("tier").isin(list(tiers))


def is_fallback() -> Column:
    """Return whether a stored score is the fallback for a failed call rather than model output."""
    return F.col("rationale").eqNullSafe(FALLBACK_ASSESSMENT["rationale"])


def mean_to_one_decimal(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to one decimal place, half away from zero; null if ``count`` is 0.

    Uses integer arithmetic to avoid double rounding: decimal division already rounds, which would
    turn a mean of 50.0499999 into 50.05 and then into 50.1.
    """
    total = total.cast("decimal(30,0)")
    tenths = F.call_function(
        "div", 20 * F.abs(total) + count, 2 * F.nullif(count, F.lit(0))
    )
    return (
        F.when(total < 0, -tenths).otherwise(tenths).cast("decimal(12,0)") / 10
    ).cast("decimal(11,1)")
