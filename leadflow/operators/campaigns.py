"""Enrollment, scheduling and performance metrics for multi-touch email campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.contact_fields import normalize_contact_email
from leadflow.functions.scoring import GOOD_TIERS
from leadflow.functions.text import or_empty
from leadflow.functions.times import timestamp_literal, plus_days, seconds_between
from leadflow.operators.contacts import get_export_candidates
from leadflow.operators.grouping import first_per_key
from leadflow.operators.history import get_latest_scores
from leadflow.operators.ordered import as_of_join, exact_median
from leadflow.operators.skew import prefilter_by_keys, skew_join
from leadflow.schema import STORED_TABLES

MEMBER_KEY = ["campaign_id", "lead_id"]

# Members with an open status still receive emails. A suppressing status blocks all emails to the address.
OPEN_STATUSES = ("pending", "sent")
SUPPRESSING_STATUSES = ("bounced", "unsubscribed")


def validate_enrollment_requests(
    pending: DataFrame, campaigns: DataFrame, leads: DataFrame
) -> DataFrame:
    """Deduplicate enrollment requests, keeping the earliest ``requested_at``, and add a ``reason`` to invalid ones."""
    writes = pending.filter(
        (F.col("operation") == "insert") & (F.col("table_name") == "campaign_leads")
    )
    requests = writes.groupBy(*MEMBER_KEY).agg(
        F.min("queued_at").alias("requested_at"), F.min("write_id").alias("write_id")
    )
    for key, parents in zip(MEMBER_KEY, (campaigns, leads)):
        parent_keys = (
            parents.select(key).distinct().withColumn(f"known_{key}", F.lit(True))
        )
        requests = skew_join(
            requests, parent_keys, key, "left", row_id="write_id", origin=writes
        )
    reason = F.coalesce(
        *(
            F.when(F.col(f"known_{key}").isNull(), f"null or unknown {key}")
            for key in MEMBER_KEY
        )
    )
    return requests.select(
        *MEMBER_KEY, "requested_at", "write_id", reason.alias("reason")
    )


def match_campaigns_by_sector(
    leads: DataFrame,
    scores: DataFrame,
    validations: DataFrame,
    campaigns: DataFrame,
    tiers: Sequence[str] = GOOD_TIERS,
) -> DataFrame:
    """Pair each qualified lead with the active campaigns whose segment matches its sector."""
    active = campaigns.filter((F.col("status") == "active") & (F.col("segment") != ""))
    segments = active.select("campaign_id", F.col("segment").alias("sector"))
    qualified = get_export_candidates(leads, scores, validations, tiers)
    return (
        skew_join(qualified, segments, "sector", row_id="lead_id", origin=leads)
        .select(*MEMBER_KEY)
        .distinct()
    )


def new_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return campaign-lead pairs not yet enrolled under any status, with the default touch number and status."""
    schema = STORED_TABLES["campaign_leads"]
    defaults = (
        F.lit(schema[name].default).cast(schema[name].type).alias(name)
        for name in ("touch_number", "status")
    )
    new_pairs = pairs.join(
        prefilter_by_keys(members.select(MEMBER_KEY).distinct(), pairs, MEMBER_KEY),
        MEMBER_KEY,
        "left_anti",
    )
    return new_pairs.select(*MEMBER_KEY, *defaults, *pairs.drop(*MEMBER_KEY).columns)


def schedule_remaining_touches(
    campaigns: DataFrame, members: DataFrame, start: datetime
) -> DataFrame:
    """Return one row per member and remaining touch. Touch n is due n - 1 intervals after ``start``."""
    cadences = campaigns.select("campaign_id", "touch_count", "interval_days")
    days_after_start = (F.col("touch").cast("bigint") - 1) * F.col("interval_days")
    return (
        skew_join(members, cadences, "campaign_id", row_id="id")
        .filter(F.col("touch_number") <= F.col("touch_count"))
        .withColumn("touch", F.explode(F.sequence("touch_number", "touch_count")))
        .withColumn("due_at", plus_days(timestamp_literal(start), days_after_start))
        .select(F.col("id").alias("member_id"), *MEMBER_KEY, "touch", "due_at")
    )


def get_due_members(
    campaigns: DataFrame, members: DataFrame, now: datetime
) -> DataFrame:
    """Return members of active campaigns whose next touch is due at ``now``, with the campaign's ``touch_count``."""
    cadences = campaigns.filter(F.col("status") == "active").select(
        "campaign_id", "touch_count", "interval_days"
    )
    is_due = F.col("sent_at").isNull() | (
        plus_days(F.col("sent_at"), F.col("interval_days")) <= timestamp_literal(now)
    )
    open_members = skew_join(
        members.filter(F.col("status").isin(*OPEN_STATUSES)),
        cadences,
        "campaign_id",
        row_id="id",
    )
    return open_members.filter((F.col("touch_number") <= F.col("touch_count")) & is_due)


def select_recipients(
    due_members: DataFrame, members: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return the first due membership per campaign and lead whose ``email`` is not suppressed.

    An address is suppressed if it bounced or unsubscribed in any campaign, under any lead. Memberships are
    deduplicated before the join, so each lead has at most one row per campaign.
    """
    lead_emails = _get_lead_emails(leads)
    unsuppressed = skew_join(
        lead_emails,
        get_suppressed_emails(members, leads),
        "email",
        "left_anti",
        row_id="lead_id",
    )
    return first_per_key(due_members, MEMBER_KEY, ["id"], "id", "touch_number").join(
        unsuppressed, "lead_id"
    )


def send_list(recipients: DataFrame, scores: DataFrame) -> DataFrame:
    """Keep the lowest ``member_id`` per campaign and email, and add that lead's latest personalization hook."""
    with_hooks = recipients.join(
        get_latest_scores(scores, "personalization_hook"), "lead_id", "left"
    )
    output_cols = "lead_id", "touch_number", "personalization_hook", "id"
    return first_per_key(
        with_hooks, ["campaign_id", "email"], ["id"], *output_cols
    ).withColumnRenamed("id", "member_id")


def advance_members(
    due_members: DataFrame, recipients: DataFrame, now: datetime
) -> DataFrame:
    """Return the due memberships matching ``recipients``, marked as sent at ``now`` and advanced to the next touch."""
    sent_members = skew_join(
        due_members, recipients.select(MEMBER_KEY), MEMBER_KEY, "left_semi", row_id="id"
    )
    return sent_members.withColumns(
        {
            "status": F.when(
                F.col("touch_number") >= F.col("touch_count"), "completed"
            ).otherwise("sent"),
            "touch_number": F.try_add("touch_number", F.lit(1)),
            "sent_at": timestamp_literal(now),
        }
    )


def get_suppressed_emails(members: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the suppression list, with ``bounced`` and ``unsubscribed`` membership counts per ``email``."""
    counts_per_lead = (
        members.filter(F.col("status").isin(*SUPPRESSING_STATUSES))
        .groupBy("lead_id")
        .agg(
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in SUPPRESSING_STATUSES
            )
        )
    )
    totals = (F.sum(status).alias(status) for status in SUPPRESSING_STATUSES)
    return (
        _get_lead_emails(leads)
        .join(counts_per_lead, "lead_id")
        .groupBy("email")
        .agg(*totals)
    )


def summarize_performance(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Compute member, send, reply and bounce metrics and the exact median time to reply for each campaign."""
    is_contacted = F.col("sent_at").isNotNull()
    counts = members.groupBy("campaign_id").agg(
        F.count("*").alias("members"),
        F.count_if(is_contacted).alias("contacted"),
        F.count_if(is_contacted & F.col("replied_at").isNotNull()).alias("replied"),
        F.count_if(is_contacted & (F.col("status") == "bounced")).alias("bounced"),
    )
    replied_members = members.filter(F.col("replied_at") >= F.col("sent_at"))
    reply_delays = replied_members.withColumn(
        "delay", seconds_between("sent_at", "replied_at")
    )
    median_delays = exact_median(reply_delays, "campaign_id", "delay", "id")
    return (
        campaigns.select("campaign_id", "name")
        .join(counts, "campaign_id", "left")
        .fillna(0)
        .join(median_delays, "campaign_id", "left")
        .withColumns(
            {
                "reply_rate": F.try_divide("replied", "contacted"),
                "bounce_rate": F.try_divide("bounced", "contacted"),
                "median_reply_hours": F.col("median").cast("double") / 3600,
            }
        )
        .drop("median")
    )


def get_sent_emails(members: DataFrame) -> DataFrame:
    """Return the memberships that have been emailed, with a ``replied`` flag."""
    sent_members = members.filter(F.col("sent_at").isNotNull())
    return sent_members.select(
        "id", "lead_id", "sent_at", F.col("replied_at").isNotNull().alias("replied")
    )


def reply_rate_by_tier(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute reply rates by each lead's model and tier as of send time, using '' for missing values."""
    score_history = scores.select("id", "lead_id", "scored_at", "model_used", "tier")
    return (
        as_of_join(
            get_sent_emails(members),
            "lead_id",
            "sent_at",
            score=(score_history, "scored_at"),
        )
        .groupBy(
            or_empty("score.model_used").alias("model_used"),
            or_empty("score.tier").alias("tier"),
        )
        .agg(F.count("*").alias("contacted"), F.count_if("replied").alias("replied"))
        .withColumn("reply_rate", F.col("replied") / F.col("contacted"))
    )


def _get_lead_emails(leads: DataFrame) -> DataFrame:
    return leads.filter(F.col("email").contains("@")).select(
        "lead_id", normalize_contact_email("email").alias("email")
    )
