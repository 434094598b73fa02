"""Backfill missing validations and enrichments for stored leads from previously logged provider replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.contact_fields import (
    normalize_intake_email,
    is_well_formed_email,
)
from leadflow.operators import replies
from leadflow.operators.qualification import RESEARCH_PROVIDER_LABEL, truncate_status
from leadflow.operators.skew import skew_join


def recover_missing_validations(
    leads: DataFrame, validations: DataFrame, reply_log: DataFrame, threshold: float
) -> DataFrame:
    """Return the latest verifier result for each lead without a validation, unless that request failed.

    The verifier received emails as normalized at intake, so stored emails are normalized the same way for the join.
    """
    results = replies.parse_verification(
        replies.get_latest_replies(reply_log, "email"), threshold
    ).filter(~F.col("failed"))
    recovered = results.select(
        "*", truncate_status("status"), F.col("fetched_at").alias("validated_at")
    ).drop("body")
    lead_emails = leads.filter(is_well_formed_email("email")).select(
        "lead_id", normalize_intake_email("email").alias("email")
    )
    return _join_leads_missing_details(validations, lead_emails, recovered, "email")


def recover_missing_enrichments(
    leads: DataFrame, enrichments: DataFrame, reply_log: DataFrame
) -> DataFrame:
    """Return the text, if any, of the latest company research reply for each lead without an enrichment."""
    recovered = as_enrichments(
        replies.parse_research(replies.get_latest_replies(reply_log, "company"))
    )
    return _join_leads_missing_details(
        enrichments, leads.select("lead_id", "company"), recovered, "company"
    )


def as_enrichments(research: DataFrame) -> DataFrame:
    """Map parsed research replies that contain text to the column names of ``enrichments``."""
    return research.filter(F.col("outcome") == "ok").select(
        "company",
        "reply_id",
        F.lit(RESEARCH_PROVIDER_LABEL).alias("provider"),
        F.col("content").alias("company_desc"),
        "raw_response",
        F.col("fetched_at").alias("enriched_at"),
    )


def _join_leads_missing_details(
    details: DataFrame, leads: DataFrame, recovered: DataFrame, join_key: str
) -> DataFrame:
    unmatched_leads = leads.join(
        details.select("lead_id").distinct(), "lead_id", "left_anti"
    )
    return skew_join(
        unmatched_leads, recovered, join_key, row_id="lead_id", origin=leads
    )
