"""Cascading deletes for lead erasure, covering the stored tables and their raw inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.contact_fields import normalize_contact_email
from leadflow.operators import intake
from leadflow.operators.grouping import union_all
from leadflow.operators.skew import prefilter_by_keys, skew_join
from leadflow.schema import LEAD_DETAIL_TABLES

PURGED_TABLES = (
    "leads",
    *LEAD_DETAIL_TABLES,
    "submissions",
    "csv_lines",
    "verify_replies",
    "score_replies",
)


def find_orphaned_emails(leads: DataFrame, leads_to_delete: DataFrame) -> DataFrame:
    """Return each normalized email ``address`` that is used only by leads being deleted."""
    flagged_leads = leads.join(
        leads_to_delete.withColumn("doomed", F.lit(True)), "lead_id", "left"
    )
    is_orphaned = F.bool_and(F.col("doomed").isNotNull()).alias("all_go")
    emails = flagged_leads.groupBy(
        normalize_contact_email("email").alias("address")
    ).agg(is_orphaned)
    return emails.filter("all_go").select("address").dropna()


def find_submissions_by_email(submissions: DataFrame, emails: DataFrame) -> DataFrame:
    """Return the ``ingest_id`` of each JSON object payload whose email is in ``emails``, even if it fails validation."""
    records = intake.screen_direct_records(intake.deduplicate_submissions(submissions))
    return _find_ids_by_email(records, "ingest_id", emails)


def plan_deletions(
    tables: Mapping[str, DataFrame],
    leads_to_delete: DataFrame,
    emails: DataFrame,
    ingest_ids: DataFrame,
) -> DataFrame:
    """Return the ``rows_removed`` count per ``table_name`` and ``row_id`` (the value of the table's first column)."""

    def find_ids_by_key(table: str, keys: DataFrame) -> DataFrame:
        row_id = tables[table].columns[0]
        return skew_join(
            tables[table], keys, keys.columns, "left_semi", row_id=row_id
        ).select(row_id)

    ids_by_table = {
        **{
            table: find_ids_by_key(table, leads_to_delete)
            for table in ("leads", *LEAD_DETAIL_TABLES)
        },
        "score_replies": find_ids_by_key("score_replies", ingest_ids),
        "verify_replies": _find_ids_by_email(
            tables["verify_replies"], "reply_id", emails
        ),
        "csv_lines": _find_ids_by_email(
            intake.validate_csv_lines(tables["csv_lines"]), "line_id", emails
        ),
    }
    counts = {
        table: ids.withColumn("count", F.lit(1).cast("bigint"))
        for table, ids in ids_by_table.items()
    }
    delivery_counts = (
        prefilter_by_keys(tables["submissions"], ingest_ids, "ingest_id")
        .groupBy("ingest_id")
        .count()
    )
    counts["submissions"] = ingest_ids.join(delivery_counts, "ingest_id")
    columns = "table_name", "row_id", "rows_removed"
    return union_all(
        [df.select(F.lit(table), "*").toDF(*columns) for table, df in counts.items()]
    )


def apply_deletions(df: DataFrame, table: str, deletion_plan: DataFrame) -> DataFrame:
    """Drop the rows listed in ``deletion_plan``. Redelivered submissions are salted by a generated id to avoid skew."""
    row_id = df.columns[0]
    ids_to_delete = deletion_plan.filter(F.col("table_name") == table).select(
        F.col("row_id").alias(row_id)
    )
    if table != "submissions":
        return df.join(ids_to_delete, row_id, "left_anti")
    indexed = df.withColumn("place", F.monotonically_increasing_id())
    return skew_join(indexed, ids_to_delete, row_id, "left_anti", row_id="place").drop(
        "place"
    )


def _find_ids_by_email(df: DataFrame, row_id: str, emails: DataFrame) -> DataFrame:
    normalized = df.select(row_id, normalize_contact_email("email").alias("address"))
    return skew_join(normalized, emails, "address", "left_semi", row_id=row_id).select(
        row_id
    )
