"""Jobs for email campaign enrollment, sending and reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.scoring import GOOD_TIERS
from leadflow.functions.times import timestamp_literal, utc_now
from leadflow.operators import campaigns
from leadflow.operators.constraints import conform_to_schema
from leadflow.plans import period
from leadflow.plans.crm import read_export_tables
from leadflow.sources.scratch import ScratchSpace, scratch_space
from leadflow.sources.warehouse import Upsert, Warehouse

_SENDING_TABLES = ("campaigns", "campaign_leads", "leads", "scores")


def enroll_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the queued campaign memberships that do not exist yet, starting at the first touch.

    Requests with a null or unknown campaign or lead are written to ``refused_enrollments``.
    """
    tables = Warehouse(spark, output_dir, data_dir)
    with scratch_space(spark) as scratch:
        requests = scratch.keep(
            campaigns.validate_enrollment_requests(
                *tables.read_all("pending_writes", "campaigns", "leads")
            )
        )
        is_valid = F.col("reason").isNull()
        enrollments = requests.filter(is_valid).drop("write_id", "reason")
        return _enroll(
            enrollments, tables, scratch, refused_enrollments=requests.filter(~is_valid)
        )


def enroll_qualified_leads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tiers: Sequence[str] = GOOD_TIERS,
    reject_catch_all: bool = False,
) -> DataFrame:
    """Enroll deliverable leads of the given tiers in their sector's active campaigns and return the new memberships.

    With ``reject_catch_all``, validations on catch-all domains do not qualify a lead.
    """
    tables = Warehouse(spark, output_dir, data_dir)
    enrollments = campaigns.match_campaigns_by_sector(
        *read_export_tables(tables, reject_catch_all), tables.read("campaigns"), tiers
    )
    with scratch_space(spark) as scratch:
        return _enroll(enrollments, tables, scratch)


def campaign_touches(
    spark: SparkSession, data_dir: str, *, start: datetime = period.CAMPAIGN_START
) -> DataFrame:
    """Return every member's remaining touches with their due times, for sequences that begin at ``start``."""
    return campaigns.schedule_remaining_touches(
        *Warehouse(spark, data_dir).read_all("campaigns", "campaign_leads"), start
    )


def campaign_send_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = period.PERIOD_END,
) -> DataFrame:
    """Write the emails due at ``now`` to ``send_list``, excluding bounced and unsubscribed addresses."""
    campaigns_df, members, leads, scores = Warehouse(spark, data_dir).read_all(
        *_SENDING_TABLES
    )
    recipients = campaigns.select_recipients(
        campaigns.get_due_members(campaigns_df, members, now), members, leads
    )
    return Warehouse(spark, output_dir).save(
        "send_list", campaigns.send_list(recipients, scores).drop("member_id")
    )


def send_campaign_emails(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = period.PERIOD_END,
) -> DataFrame:
    """Record the emails due at ``now`` as sent, and advance every membership they cover to its next touch.

    Appends to ``send_log`` and upserts the memberships in one commit. The job is idempotent: rerunning a
    timestamp already in ``send_times`` changes nothing. Returns the emails logged at ``now``, for the mailer.
    """
    tables = Warehouse(spark, output_dir, data_dir)
    is_current_send = F.col("sent_at") == timestamp_literal(now)
    if (
        not tables.has("send_times")
        or tables.read("send_times").filter(is_current_send).isEmpty()
    ):
        campaigns_df, members, leads, scores = tables.read_all(*_SENDING_TABLES)
        with scratch_space(spark) as scratch:
            due_members = scratch.keep(
                campaigns.get_due_members(campaigns_df, members, now)
            )
            recipients = scratch.keep(
                campaigns.select_recipients(due_members, members, leads)
            )
            tables.commit(
                append={
                    "send_log": campaigns.send_list(recipients, scores).withColumn(
                        "sent_at", timestamp_literal(now)
                    ),
                    "send_times": spark.range(1).select(
                        timestamp_literal(now).alias("sent_at")
                    ),
                },
                upsert={
                    "campaign_leads": Upsert(
                        campaigns.advance_members(due_members, recipients, now), ["id"]
                    )
                },
            )
        tables.fold()
    return tables.read("send_log").filter(is_current_send)


def advance_campaigns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    times: Sequence[datetime] = period.SEND_TIMES,
) -> DataFrame:
    """Run ``send_campaign_emails`` for each time chronologically, and return every membership with its ``emails_sent``."""
    if not times:
        raise ValueError("give at least one time")
    output_dir = Warehouse(spark, output_dir).root
    for now in sorted(times):
        send_campaign_emails(spark, data_dir, output_dir, now=now)
    members, send_log = Warehouse(spark, output_dir, data_dir).read_all(
        "campaign_leads", "send_log"
    )
    member_status = members.select(
        F.col("id").alias("member_id"),
        *campaigns.MEMBER_KEY,
        "touch_number",
        "status",
        "sent_at",
    )
    send_counts = send_log.groupBy("member_id").agg(
        F.count("*").cast("int").alias("emails_sent")
    )
    return member_status.join(send_counts, "member_id", "left").fillna(
        0, ["emails_sent"]
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report members, sends, replies, bounces and median reply time per campaign."""
    return campaigns.summarize_performance(
        *Warehouse(spark, data_dir).read_all("campaigns", "campaign_leads")
    )


def reply_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reply rates to evaluate the model's tiers, using each lead's score as of the send time."""
    return campaigns.reply_rate_by_tier(
        *Warehouse(spark, data_dir).read_all("campaign_leads", "scores")
    )


def _enroll(
    enrollments: DataFrame,
    tables: Warehouse,
    scratch: ScratchSpace,
    **reports: DataFrame,
) -> DataFrame:
    """Append new enrollments to ``campaign_leads`` and overwrite ``last_enrollments`` with them, in one commit."""
    new_members = scratch.keep_numbered(
        campaigns.new_members(enrollments, tables.read("campaign_leads"))
    )
    members = tables.with_new_ids("campaign_leads", new_members)
    tables.commit(
        append={
            "campaign_leads": conform_to_schema(members, "campaign_leads", utc_now())
        },
        replace={"last_enrollments": new_members.drop("serial"), **reports},
    )
    return tables.read("last_enrollments")
