"""Jobs for the verification, research and scoring providers: building requests, parsing replies and health metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.times import timestamp_literal
from leadflow.operators import replies, requests
from leadflow.operators.intake import accepted_leads
from leadflow.operators.qualification import filter_deliverable_leads
from leadflow.operators.replies import DEFAULT_DELIVERABILITY_THRESHOLD
from leadflow.plans import period
from leadflow.plans.qualification import read_reply_logs
from leadflow.sources.warehouse import Upsert, Warehouse


def email_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
) -> DataFrame:
    """Parse the verifier's latest reply for each email address into a deliverability verdict."""
    return replies.email_verdicts(
        Warehouse(spark, data_dir).read("verify_replies"), threshold
    )


def parse_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each company's research text from the research service's latest reply."""
    return replies.company_research(
        Warehouse(spark, data_dir).read("enrich_replies")
    ).drop("raw_response")


def parse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the scoring model's latest reply for each submission and flag whether it can be stored."""
    return replies.lead_assessments(Warehouse(spark, data_dir).read("score_replies"))


def verification_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``verification_requests``: the accepted addresses that have no usable verifier reply yet."""
    submissions, verify_replies = Warehouse(spark, data_dir).read_all(
        "submissions", "verify_replies"
    )
    requests_df = requests.verification_requests(
        accepted_leads(submissions), replies.email_verdicts(verify_replies)
    )
    return Warehouse(spark, output_dir).save("verification_requests", requests_df)


def enrichment_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
) -> DataFrame:
    """Write ``enrichment_requests``: one research prompt per company that has a lead with a deliverable address."""
    submissions, verify_replies = Warehouse(spark, data_dir).read_all(
        "submissions", "verify_replies"
    )
    deliverable = filter_deliverable_leads(
        accepted_leads(submissions), replies.email_verdicts(verify_replies, threshold)
    )
    return Warehouse(spark, output_dir).save(
        "enrichment_requests", requests.research_requests(deliverable)
    )


def scoring_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
) -> DataFrame:
    """Write ``scoring_requests``: the scoring model's prompt for each lead with a deliverable address."""
    data = Warehouse(spark, data_dir)
    accepted = accepted_leads(data.read("submissions"))
    deliverable = filter_deliverable_leads(
        accepted, replies.email_verdicts(data.read("verify_replies"), threshold)
    )
    requests_df = requests.scoring_requests(
        deliverable,
        replies.company_research(data.read("enrich_replies")),
        origin=accepted,
    )
    return Warehouse(spark, output_dir).save("scoring_requests", requests_df)


def merge_reply_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = period.LAST_CACHE_MERGE,
) -> DataFrame:
    """Upsert the verifier and research replies fetched at or after ``since`` into ``reply_cache``.

    The cache holds the latest reply per provider and key. If it does not exist, it is initialized from
    the older replies. Returns the cache, with whether this merge 'kept', 'inserted' or 'updated' each row.
    """
    reply_log = replies.cacheable_replies(
        *Warehouse(spark, data_dir).read_all("verify_replies", "enrich_replies")
    )
    is_recent = F.col("fetched_at") >= timestamp_literal(since)
    output = Warehouse(spark, output_dir)
    if not output.has("reply_cache"):
        _merge_into_cache(reply_log.filter(~is_recent), output)
    _merge_into_cache(reply_log.filter(is_recent), output)
    change_type = F.when(
        F.col("run_number") == output.last_run, F.col("change_type")
    ).otherwise("kept")
    return (
        output.read("reply_cache")
        .withColumn("change_type", change_type)
        .drop("run_number")
    )


def provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages and unusable replies per provider and day, which otherwise look like bad emails or zero scores."""
    return replies.provider_health(read_reply_logs(Warehouse(spark, data_dir)))


def approx_provider_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per provider and day, for tuning timeouts."""
    return replies.latency_quantiles(read_reply_logs(Warehouse(spark, data_dir)))


def _merge_into_cache(incoming: DataFrame, output: Warehouse) -> None:
    cache = (
        output.read("reply_cache") if output.has("reply_cache") else incoming.limit(0)
    )
    changes = replies.cache_changes(cache, incoming).withColumn(
        "run_number", F.lit(output.last_run + 1)
    )
    output.commit(upsert={"reply_cache": Upsert(changes, ["provider", "request_key"])})
