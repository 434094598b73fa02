"""Aggregate history tables to one row per lead.

Jobs pre-aggregate scores, validations, enrichments and memberships before joining them to leads.
The join is then one-to-one on ``lead_id``, reuses the aggregate's partitioning, and is unaffected by
skew in the number of rows per lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.grouping import last_per_key


def get_latest_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each lead's latest score. Null timestamps sort oldest; the highest id breaks ties."""
    return last_per_key(scores, ["lead_id"], ["scored_at", "id"], *columns)


def get_latest_validations(validations: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each lead's latest validation, ordered as in ``get_latest_scores``."""
    return last_per_key(validations, ["lead_id"], ["validated_at", "id"], *columns)


def get_latest_enrichments(enrichments: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each lead's latest enrichment, ordered as in ``get_latest_scores``."""
    return last_per_key(enrichments, ["lead_id"], ["enriched_at", "id"], *columns)


def get_latest_research_texts(enrichments: DataFrame, *columns: str) -> DataFrame:
    """Return each lead's latest non-empty ``company_desc``, with ``columns`` from the same row."""
    return get_latest_enrichments(
        enrichments.filter(F.col("company_desc") != ""), "company_desc", *columns
    )


def get_deliverable_leads(validations: DataFrame) -> DataFrame:
    """Return each ``lead_id`` with at least one deliverable validation, not necessarily the latest."""
    return validations.filter("deliverable").select("lead_id").distinct()


def summarize_outreach(members: DataFrame) -> DataFrame:
    """Aggregate ``contacted``, ``bounced`` and ``replied`` flags per enrolled lead, true if so in any campaign."""
    return members.groupBy("lead_id").agg(
        F.bool_or(F.col("sent_at").isNotNull()).alias("contacted"),
        F.bool_or(F.col("status").eqNullSafe("bounced")).alias("bounced"),
        F.bool_or(F.col("replied_at").isNotNull()).alias("replied"),
    )
