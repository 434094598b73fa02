"""Reports and aggregate metrics for stored leads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions.scoring import GOOD_TIERS
from leadflow.operators import accounts, deliverability, listings, statistics
from leadflow.plans import period
from leadflow.sources.warehouse import Warehouse

SCORED_LEADS_VIEW = "v_leads_scored"


def lead_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard totals: row count, tier A and B counts and average score."""
    return statistics.dashboard_totals(
        *Warehouse(spark, data_dir).read_all("leads", "scores")
    )


def stats_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard totals by sector and source, with subtotals marked '*'."""
    return statistics.totals_by_segment(
        *Warehouse(spark, data_dir).read_all("leads", "scores")
    )


def daily_lead_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and tier A/B leads per calendar day, with a rolling seven-day sum and a running total."""
    return statistics.daily_trend(
        *Warehouse(spark, data_dir).read_all("leads", "scores")
    )


def approx_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct contact count by sector and month, with subtotals marked '*'."""
    return statistics.audience_size(Warehouse(spark, data_dir).read("leads"))


def lead_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of the fields needed for scoring and export, by source."""
    return statistics.field_completeness(Warehouse(spark, data_dir).read("leads"))


def leads_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all leads with scores and deliverability, ranked by score, and register the ``v_leads_scored`` view."""
    ranked = listings.scored_leads(
        *Warehouse(spark, data_dir).read_all("leads", "scores", "validations")
    )
    ranked.createOrReplaceTempView(SCORED_LEADS_VIEW)
    return ranked


def qualified_leads(
    spark: SparkSession, data_dir: str, *, tiers: Sequence[str] = GOOD_TIERS
) -> DataFrame:
    """Return deliverable leads in the given tiers with company, score and personalization hook, ranked by score."""
    return listings.qualified_leads(
        *Warehouse(spark, data_dir).read_all("leads", "scores", "validations"), tiers
    )


def top_leads_per_sector(
    spark: SparkSession, data_dir: str, *, count: int = 25
) -> DataFrame:
    """Return the top ``count`` deliverable leads per sector, using each lead's latest score and validation."""
    return listings.top_per_sector(
        *Warehouse(spark, data_dir).read_all("leads", "scores", "validations"), count
    )


def current_lead_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``lead_profiles``: one row per lead with its latest score, validation and enrichment."""
    tables = Warehouse(spark, data_dir).read_all(
        "leads", "scores", "validations", "enrichments", "campaign_leads"
    )
    return Warehouse(spark, output_dir).save(
        "lead_profiles", listings.current_profiles(*tables)
    )


def refresh_queue(
    spark: SparkSession, data_dir: str, *, stale_before: datetime = period.STALE_BEFORE
) -> DataFrame:
    """Return leads to reprocess because their validation, enrichment or score is missing, failed or stale."""
    tables = Warehouse(spark, data_dir).read_all(
        "leads", "validations", "enrichments", "scores"
    )
    return listings.refresh_queue(*tables, stale_before)


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads by company, with contact counts, score metrics, reply counts and the top-scoring lead."""
    return accounts.rollup(
        *Warehouse(spark, data_dir).read_all("leads", "scores", "campaign_leads")
    )


def tech_stack_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads, tier A leads and companies for each tool in the enriched companies' tech stacks."""
    return accounts.summarize_tool_usage(
        *Warehouse(spark, data_dir).read_all("leads", "enrichments", "scores")
    )


def domain_deliverability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize verification results and actual bounces by email domain, to detect dead and catch-all domains."""
    return deliverability.summarize_by_domain(
        *Warehouse(spark, data_dir).read_all("leads", "validations", "campaign_leads")
    )


def gate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing leads and their bounces and replies at each verifier threshold, for threshold tuning."""
    tables = Warehouse(spark, data_dir).read_all(
        "leads", "validations", "campaign_leads"
    )
    return deliverability.sweep_thresholds(*tables)
