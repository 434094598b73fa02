"""Build provider requests, deduplicated so that each address and company is requested only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import prompts
from leadflow.functions.text import or_empty
from leadflow.operators.qualification import attach_research


def verification_requests(leads: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return addresses with a missing or failed reply, with their pending lead count and earliest received time."""
    failed = F.col("failed")
    return (
        leads.groupBy("email")
        .agg(
            F.count("*").alias("waiting"),
            F.min("received_at").alias("first_received_at"),
        )
        .join(verdicts, "email", "left")
        .withColumn("cause", F.when(failed.isNull(), "no_reply").when(failed, "failed"))
        .filter(F.col("cause").isNotNull())
        .select("email", "cause", "waiting", "first_received_at")
    )


def research_requests(
    leads: DataFrame, template: str = prompts.RESEARCH_TEMPLATE
) -> DataFrame:
    """Build one research request per distinct company name. Names are not normalized."""
    return (
        leads.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count("*").alias("lead_count"))
        .withColumns(
            {
                "max_tokens": F.lit(prompts.RESEARCH_MAX_TOKENS),
                "prompt": prompts.render(template),
            }
        )
    )


def scoring_requests(
    leads: DataFrame, research: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Build one request per submitted lead. Leads whose research reply has no text are skipped and get the fallback."""
    excerpts = research.select(
        "company", "outcome", _truncate_context("content").alias("company_desc")
    )
    enriched = attach_research(leads, excerpts, origin).filter(
        F.col("research_outcome") != "no_text"
    )
    return scoring_prompts(enriched, "ingest_id")


def scoring_prompts(
    leads: DataFrame, key: str, template: str = prompts.SCORING_TEMPLATE
) -> DataFrame:
    """Build the scoring request for each lead from its fields and its truncated ``company_desc``."""
    fields = ["full_name", "role", "company", "sector"]
    return (
        leads.select(key, *fields, _truncate_context("company_desc").alias("context"))
        .fillna(prompts.NULL_PLACEHOLDER, fields)
        .withColumns(
            {
                "max_tokens": F.lit(prompts.SCORING_MAX_TOKENS),
                "prompt": prompts.render(template),
            }
        )
    )


def _truncate_context(text_col: str) -> Column:
    return F.substring(or_empty(text_col), 1, prompts.SCORING_CONTEXT_LENGTH)
