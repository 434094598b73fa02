"""Lead listings and work queues for review and follow-up."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.scoring import GOOD_TIERS, in_tiers, is_fallback
from leadflow.functions.text import or_empty
from leadflow.functions.times import timestamp_literal
from leadflow.operators.contacts import sort_for_export
from leadflow.operators.history import (
    get_latest_enrichments,
    get_latest_scores,
    get_latest_validations,
)
from leadflow.operators.skew import top_n_per_key, two_sided_skew_join

SCORE_SUMMARY_COLUMNS = ("score", "tier", "personalization_hook")


def join_scores(leads: DataFrame, scores: DataFrame, how: str) -> DataFrame:
    """Join leads to scores, returning one row per score with its summary columns and ``score_id``."""
    summaries = scores.select(
        "lead_id", F.col("id").alias("score_id"), *SCORE_SUMMARY_COLUMNS
    )
    return two_sided_skew_join(
        leads, summaries, "lead_id", how, left_id="id", right_id="score_id"
    )


def combinations(
    leads: DataFrame, scores: DataFrame, validations: DataFrame, how: str
) -> DataFrame:
    """Join leads to scores and validations, returning one row per (score, validation) pair for each lead."""
    scored = join_scores(leads, scores, how).withColumn(
        "id", F.coalesce("score_id", "id")
    )
    validation_results = validations.select(
        "lead_id", F.col("id").alias("validation_id"), "deliverable"
    )
    return two_sided_skew_join(
        scored,
        validation_results,
        "lead_id",
        how,
        left_id="id",
        right_id="validation_id",
        left_like=scores,
    )


def qualified_leads(
    leads: DataFrame,
    scores: DataFrame,
    validations: DataFrame,
    tiers: Sequence[str] = GOOD_TIERS,
) -> DataFrame:
    """Return one row per combination of lead, score in ``tiers`` and deliverable validation, in export order."""
    joined = combinations(
        leads,
        scores.filter(in_tiers(tiers)),
        validations.filter("deliverable"),
        "inner",
    )
    lead_columns = (
        "lead_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "company",
        "sector",
    )
    return sort_for_export(joined, "score_id", "validation_id").select(
        *lead_columns, *SCORE_SUMMARY_COLUMNS
    )


def scored_leads(
    leads: DataFrame, scores: DataFrame, validations: DataFrame
) -> DataFrame:
    """Left join leads to all their scores and validations, sorted by score descending."""
    joined = combinations(leads, scores, validations, "left")
    lead_columns = ("lead_id", "full_name", "email", "company", "role", "sector")
    ranked = sort_by_score(joined, "score_id", "validation_id")
    return ranked.select(
        *lead_columns, *SCORE_SUMMARY_COLUMNS, "deliverable", "created_at"
    )


def sort_by_score(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort by score descending with nulls last, unlike the export, which puts nulls first."""
    return df.orderBy(F.desc_nulls_last("score"), "lead_id", *tie_breakers)


def top_per_sector(
    leads: DataFrame, scores: DataFrame, validations: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` leads per sector by latest score, among those whose latest validation is deliverable."""
    candidates = (
        leads.withColumn("sector", or_empty("sector"))
        .join(
            get_latest_scores(scores, *SCORE_SUMMARY_COLUMNS).filter(
                F.col("score").isNotNull()
            ),
            "lead_id",
        )
        .join(
            get_latest_validations(validations, "deliverable").filter("deliverable"),
            "lead_id",
        )
    )
    top_leads = top_n_per_key(
        candidates, ["sector"], [F.desc("score"), "lead_id"], n, "sector_rank"
    )
    return top_leads.select(
        "sector",
        "sector_rank",
        "lead_id",
        "full_name",
        "company",
        *SCORE_SUMMARY_COLUMNS,
    )


def current_profiles(
    leads: DataFrame,
    scores: DataFrame,
    validations: DataFrame,
    enrichments: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Return one row per lead with its latest score, validation and enrichment, plus score and campaign counts."""
    latest_score = F.max_by(
        F.struct("score", "tier", "scored_at"), F.struct("scored_at", "id")
    )
    score_stats = scores.groupBy("lead_id").agg(
        latest_score.alias("latest"), F.count("*").alias("score_count")
    )
    validation_columns = ("deliverable", "is_catch_all")
    enrichment_columns = ("company_desc", "employee_count")
    count_columns = ["score_count", "campaign_count"]
    return (
        leads.join(score_stats, "lead_id", "left")
        .join(
            get_latest_validations(validations, *validation_columns), "lead_id", "left"
        )
        .join(
            get_latest_enrichments(enrichments, *enrichment_columns), "lead_id", "left"
        )
        .join(
            members.groupBy("lead_id").agg(F.count("*").alias("campaign_count")),
            "lead_id",
            "left",
        )
        .select(
            "lead_id",
            "email",
            "company",
            "latest.*",
            *validation_columns,
            *enrichment_columns,
            *count_columns,
        )
        .fillna(0, count_columns)
    )


def refresh_queue(
    leads: DataFrame,
    validations: DataFrame,
    enrichments: DataFrame,
    scores: DataFrame,
    stale_before: datetime,
) -> DataFrame:
    """Return each (lead, stage) whose latest result is 'missing', 'failed' or 'stale' (null or expired timestamp)."""
    stages = {
        "verify": (validations, "validated_at", F.col("deliverable").isNull()),
        "enrich": (enrichments, "enriched_at", or_empty("company_desc") == ""),
        "score": (scores, "scored_at", F.col("score").isNull() | is_fallback()),
    }
    df = leads.select("lead_id")
    for stage, (results, time_column, is_failed) in stages.items():
        latest = F.max(
            F.struct(
                F.col(time_column).alias("done_at"), "id", is_failed.alias("failed")
            )
        )
        df = df.join(
            results.groupBy("lead_id").agg(latest.alias(stage)), "lead_id", "left"
        )

    def build_refresh_status(stage: str) -> Column:
        latest = F.col(stage)
        done_at = F.col(stage)["done_at"]
        is_stale = done_at.isNull() | (done_at < timestamp_literal(stale_before))
        cause = (
            F.when(latest.isNull(), "missing")
            .when(latest["failed"], "failed")
            .when(is_stale, "stale")
        )
        return F.struct(
            F.lit(stage).alias("stage"),
            cause.alias("cause"),
            done_at.alias("last_done_at"),
        )

    return df.select(
        "lead_id", F.inline(F.array(*map(build_refresh_status, stages)))
    ).filter(F.col("cause").isNotNull())
