"""Audit the scoring model for tier consistency, score drift and implied sub-score weights."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.scoring import SUB_SCORES, is_fallback, score_to_tier
from leadflow.functions.text import or_empty
from leadflow.operators.skew import top_n_per_key, with_previous_values
from leadflow.schema import SCORE_RANGE

_FIT_SCHEMA = "intercept double, fit_weight double, intent_weight double, timing_weight double, rmse double"


def tier_bands(scores: DataFrame) -> DataFrame:
    """Compare each stored tier with the tier expected for its score band."""
    expected = score_to_tier(F.col("score"))
    return scores.select(
        F.col("id").alias("score_id"),
        "lead_id",
        "score",
        "tier",
        expected.alias("expected_tier"),
        (F.col("tier") != expected).alias("tier_mismatch"),
    )


def transitions(scores: DataFrame) -> DataFrame:
    """Aggregate score changes between a lead's consecutive non-fallback assessments, by model pair and tier pair."""
    assessment = F.struct(
        or_empty("model_used").alias("model"),
        "tier",
        F.col("score").cast("bigint").alias("score"),
    )
    model_scores = scores.dropna(
        subset=["lead_id", "score", "tier", "scored_at"]
    ).filter(~is_fallback())
    history = model_scores.select(
        "lead_id", "scored_at", "id", assessment.alias("assessment")
    )
    previous = F.col("previous_assessment")
    current = F.col("assessment")
    change = current["score"] - previous["score"]
    return (
        with_previous_values(history, "lead_id", ["scored_at", "id"], "assessment")
        .filter(previous.isNotNull())
        .groupBy(
            previous["model"].alias("from_model"),
            current["model"].alias("to_model"),
            previous["tier"].alias("from_tier"),
            current["tier"].alias("to_tier"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(change).alias("avg_change"),
            F.avg(F.abs(change)).alias("avg_abs_change"),
        )
    )


def stratified_sample(scores: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` non-fallback assessments per model and tier, or all rows of a smaller stratum.

    Rows with the smallest hashes of seed and id are selected. The sample is uniform and independent of
    row order, and each task only needs to emit its local top ``size`` rows per stratum.
    """
    strata_cols = ["model_used", "tier"]
    model_scores = scores.filter(~is_fallback()).fillna("", strata_cols)
    return (
        top_n_per_key(
            model_scores,
            strata_cols,
            [F.xxhash64(F.lit(seed), "id"), "id"],
            size,
            "draw",
        )
        .join(
            model_scores.groupBy(*strata_cols).agg(F.count("*").alias("stratum_size")),
            strata_cols,
        )
        .select(
            *strata_cols,
            "draw",
            "stratum_size",
            F.col("id").alias("score_id"),
            "score",
            "rationale",
        )
    )


def score_weights(scores: DataFrame) -> DataFrame:
    """Fit the score on the three sub-scores by least squares, per model. The fit is null if it is not unique.

    A single pass computes the Gram matrix in integers. The normal equations are then solved with
    exact rational arithmetic, so a singular system is detected without a numerical tolerance.
    """
    columns = [*SUB_SCORES, "score"]
    valid_scores = scores.filter(~is_fallback())
    for name in columns:
        valid_scores = valid_scores.filter(F.col(name).between(*SCORE_RANGE))
    terms = [F.lit(1), *map(F.col, columns)]
    moments = F.array(
        *(F.array(*(F.sum(left * right) for right in terms)) for left in terms)
    )
    return (
        valid_scores.groupBy(or_empty("model_used").alias("model_used"))
        .agg(F.count("*").alias("training_rows"), moments.alias("moments"))
        .select(
            "model_used", "training_rows", _least_squares(F.col("moments")).alias("fit")
        )
        .select("model_used", "training_rows", "fit.*")
    )


def _least_squares(moments: Column) -> Column:
    def solve(gram_matrix):
        """Run Gauss-Jordan elimination, leaving the weights and then the residual sum of squares in the last column."""
        rows = [[Fraction(int(value)) for value in row] for row in gram_matrix]
        for i in range(len(rows) - 1):
            if rows[i][i] == 0:
                return None
            pivot_row = [value / rows[i][i] for value in rows[i]]
            rows = [
                [
                    value - row[i] * pivot_value
                    for value, pivot_value in zip(row, pivot_row)
                ]
                for row in rows
            ]
            rows[i] = pivot_row
        *weights, squared_error = (row[-1] for row in rows)
        return *map(float, weights), math.sqrt(squared_error / int(gram_matrix[0][0]))

    return F.udf(solve, _FIT_SCHEMA, useArrow=True)(moments)
