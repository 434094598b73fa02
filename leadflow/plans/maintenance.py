"""Table maintenance jobs: imports, validating and applying pending writes, and backfills."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import null_if_empty
from leadflow.functions.times import utc_now
from leadflow.operators import backfill, changes, constraints, erasure
from leadflow.operators.grouping import filter_new_rows, union_all
from leadflow.operators.replies import DEFAULT_DELIVERABILITY_THRESHOLD
from leadflow.operators.skew import measure_crowding
from leadflow.plans import period
from leadflow.schema import LEAD_DETAIL_TABLES, STORED_TABLES
from leadflow.sources.buckets import BucketSpec
from leadflow.sources.dumps import read_dump
from leadflow.sources.scratch import scratch_space
from leadflow.sources.warehouse import Upsert, Warehouse

_KEYED_TABLES = [name for name, table in STORED_TABLES.items() if table.unique]


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every value in the pending inserts that violates a type, length, range or not-null constraint."""
    validated = constraints.with_violations(
        _pending_inserts(Warehouse(spark, data_dir))
    )
    return validated.select("write_id", "table_name", F.inline("violations"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lead keys, campaign keys and memberships that would be duplicates after loading all pending inserts."""
    data = Warehouse(spark, data_dir)
    return constraints.find_duplicate_keys(
        _pending_inserts(data), {name: data.read(name) for name in _KEYED_TABLES}
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows and pending inserts whose foreign key matches no stored or pending lead or campaign."""
    data = Warehouse(spark, data_dir)
    return constraints.find_foreign_key_violations(
        _pending_inserts(data), {name: data.read(name) for name in STORED_TABLES}
    )


def conform_table(
    spark: SparkSession, data_dir: str, *, load_time: datetime = period.PERIOD_END
) -> DataFrame:
    """Return each pending insert's resolved values for columns with a default. Explicit nulls are preserved."""
    return constraints.resolve_defaults(
        _pending_inserts(Warehouse(spark, data_dir)), load_time
    )


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of every pending lead and campaign, assigning a deterministic UUID where it is missing."""
    pending = Warehouse(spark, data_dir).read("pending_writes")
    return constraints.get_assigned_keys(
        constraints.get_queued_writes(pending, "insert", *constraints.PARENT_KEYS)
    )


def load_pending_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the pending inserts into the six stored tables, applying all declared defaults and constraints.

    Returns each write's outcome: 'loaded', 'invalid', 'orphan' or 'duplicate'. Rejected writes go to
    ``refused_inserts`` with their body and reason. Outcomes are recorded in ``insert_outcomes``, so no
    write is processed twice.
    """
    tables = Warehouse(spark, output_dir, data_dir)
    load_time = load_time or utc_now()
    inserts = _pending_inserts(tables)
    if tables.has("insert_outcomes"):
        inserts = filter_new_rows(inserts, tables.read("insert_outcomes"), "write_id")
    is_loaded = F.col("outcome") == "loaded"
    reason = F.coalesce(null_if_empty(constraints.format_violations()), "outcome")

    with scratch_space(spark) as scratch:
        validated = scratch.keep(
            constraints.with_assigned_keys(
                constraints.with_violations(inserts).drop("fields")
            )
        )
        outcomes = changes.classify_inserts(
            validated, {name: tables.read(name) for name in _KEYED_TABLES}
        )
        classified = scratch.keep_numbered(
            validated.join(outcomes, "write_id"), partition_by="table_name"
        )
        new_rows = {
            "insert_outcomes": classified.select("write_id", "table_name", "outcome"),
            "refused_inserts": classified.filter(~is_loaded).select(
                *inserts.columns, reason.alias("reason")
            ),
        }
        for name, max_id in tables.highest_ids(*STORED_TABLES).items():
            accepted = classified.filter(is_loaded & (F.col("table_name") == name))
            with_ids = accepted.withColumn("id", F.col("serial") + max_id)
            new_rows[name] = constraints.to_typed_rows(with_ids, name, load_time)
        tables.commit(append=new_rows)
    return tables.read("insert_outcomes")


def merge_lead_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending name, email and phone updates to the stored leads, in queue order.

    Invalid updates are skipped and written to ``refused_lead_updates``. Returns every lead's four
    updatable columns, its number of valid updates and its last update time.
    """
    tables = Warehouse(spark, output_dir, data_dir)
    leads = tables.read("leads")
    updates = constraints.get_queued_writes(
        tables.read("pending_writes"), "update", "leads"
    )
    with scratch_space(spark) as scratch:
        validated = scratch.keep(
            changes.validate_updates(updates, leads, "leads", changes.LEAD_CORRECTIONS)
        )
        patches = changes.aggregate_lead_patches(validated)
        tables.commit(
            upsert={
                "leads": Upsert(changes.apply_lead_patches(leads, patches), ["id"])
            },
            replace={
                "lead_update_counts": patches.select("lead_id", "updates"),
                "refused_lead_updates": changes.get_rejected_updates(validated),
            },
        )
    merged = tables.read("leads").join(
        tables.read("lead_update_counts"), "lead_id", "left"
    )
    return merged.select(
        "lead_id", *changes.LEAD_CORRECTIONS, "updates", "updated_at"
    ).fillna(0, ["updates"])


def delete_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending lead deletes, cascading to their scores, validations and enrichments in one commit.

    A lead that belongs to a campaign is 'blocked'; the other deletes still proceed. Returns
    ``lead_deletions``, the audit table of all requests, with the number of rows each one removed.
    """
    tables = Warehouse(spark, output_dir, data_dir)
    with scratch_space(spark) as scratch:
        requests = scratch.keep(
            _pending_delete_requests(tables, "leads", "lead_deletions")
        )
        outcomes = scratch.keep(
            changes.classify_deletes(
                requests, *tables.read_all("leads", "campaign_leads")
            )
        )
        delete_keys = outcomes.filter(F.col("outcome") == "deleted").select("lead_id")
        details = {f"{name}_removed": tables.read(name) for name in LEAD_DETAIL_TABLES}
        removed_counts = changes.with_row_counts(delete_keys, "lead_id", details)
        report = (
            outcomes.drop("members").join(removed_counts, "lead_id", "left").fillna(0)
        )
        no_deletes = delete_keys.isEmpty()
        to_rewrite = [
            name
            for name in ("leads", *LEAD_DETAIL_TABLES)
            if not (no_deletes and tables.holds(name))
        ]
        tables.commit(
            replace={
                name: changes.exclude_keys(tables.read(name), delete_keys)
                for name in to_rewrite
            },
            upsert={"lead_deletions": Upsert(report, ["lead_id"])},
        )
    return tables.read("lead_deletions")


def purge_deleted_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the tables to a new directory, purging the leads queued for deletion. Use it for erasure requests.

    This removes everything ``delete_leads`` would. Run it instead of that job, while the leads' emails are still
    available. Emails that no remaining lead uses are also purged from the submissions, the uploaded lists and the
    verifier and scorer logs. The directory must be new so that it contains no earlier table versions; deleting
    ``data_dir`` is left to its owner. Returns ``purged_rows``, which identifies removed rows by table and id only.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    requests = changes.get_delete_requests(data.read("pending_writes"), "leads")
    outcomes = changes.classify_deletes(
        requests, *data.read_all("leads", "campaign_leads")
    )
    with scratch_space(spark) as scratch:
        delete_keys = scratch.keep(
            outcomes.filter(F.col("outcome") == "deleted").select("lead_id")
        )
        if (
            output.has("purged_rows")
            and output.read("leads").join(delete_keys, "lead_id", "left_semi").isEmpty()
        ):
            return output.read("purged_rows")
        if any(map(output.has, erasure.PURGED_TABLES)):
            raise ValueError(
                f"{output.root} already holds tables, whose files would keep the rows; use a new folder"
            )
        tables = {name: data.read(name) for name in erasure.PURGED_TABLES}
        emails = scratch.keep(
            erasure.find_orphaned_emails(tables["leads"], delete_keys)
        )
        submissions = scratch.keep(
            erasure.find_submissions_by_email(tables["submissions"], emails)
        )
        deletions = scratch.keep(
            erasure.plan_deletions(tables, delete_keys, emails, submissions),
            partition_by="table_name",
        )
        purged = {
            name: erasure.apply_deletions(df, name, deletions)
            for name, df in tables.items()
        }
        output.commit(
            replace={
                **purged,
                "purged_rows": deletions.select("table_name", "row_id", "rows_removed"),
            }
        )
    return output.read("purged_rows")


def delete_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending deletes to campaigns that have no members. Returns the ``campaign_deletions`` audit table."""
    tables = Warehouse(spark, output_dir, data_dir)
    campaigns, members = tables.read_all("campaigns", "campaign_leads")
    with scratch_space(spark) as scratch:
        requests = scratch.keep(
            _pending_delete_requests(tables, "campaigns", "campaign_deletions")
        )
        outcomes = scratch.keep(changes.classify_deletes(requests, campaigns, members))
        delete_keys = outcomes.filter(F.col("outcome") == "deleted").select(
            "campaign_id"
        )
        tables.commit(
            replace={"campaigns": changes.exclude_keys(campaigns, delete_keys)},
            upsert={"campaign_deletions": Upsert(outcomes, ["campaign_id"])},
        )
    return tables.read("campaign_deletions")


def backfill_lead_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
) -> DataFrame:
    """Backfill stored leads' missing validations and enrichments from the reply logs, without calling providers.

    A lead without a validation is excluded from the CRM export regardless of its score. New rows use
    their reply's timestamp. Returns the lead, table and reply of each new row; a rerun returns no rows.
    """
    tables = Warehouse(spark, output_dir, data_dir)
    leads, validations, verify_replies = tables.read_all(
        "leads", "validations", "verify_replies"
    )
    missing = {
        "validations": backfill.recover_missing_validations(
            leads, validations, verify_replies, threshold
        ),
        "enrichments": backfill.recover_missing_enrichments(
            leads, *tables.read_all("enrichments", "enrich_replies")
        ),
    }
    with scratch_space(spark) as scratch:
        new_rows = {
            name: tables.with_new_ids(name, scratch.keep_numbered(df))
            for name, df in missing.items()
        }
        report = [
            df.select("lead_id", F.lit(name).alias("table_name"), "reply_id")
            for name, df in new_rows.items()
        ]
        tables.commit(
            append={
                name: constraints.conform_to_schema(df, name, utc_now())
                for name, df in new_rows.items()
            },
            replace={"last_backfill": union_all(report)},
        )
    return tables.read("last_backfill")


def import_table_dump(
    spark: SparkSession, data_dir: str, *, table: str, source: str
) -> DataFrame:
    """Overwrite one of the six stored tables with its CSV dump under ``source``, to migrate from a database."""
    return Warehouse(spark, data_dir).save(table, read_dump(spark, source, table))


def compact_tables(
    spark: SparkSession, data_dir: str, *, min_parts: int = 2
) -> DataFrame:
    """Compact each table fragmented by repeated writes into one part. Returns the names of the compacted tables."""
    names = Warehouse(spark, data_dir).compact(min_parts)
    return spark.createDataFrame([(name,) for name in names], "table_name string")


def bucket_tables(spark: SparkSession, data_dir: str, *, buckets: int) -> DataFrame:
    """Bucket ``leads`` and its child tables by ``lead_id`` to avoid shuffles in reports.

    A table stays bucketed until it next changes, so run this between loading and reporting. Tables
    skewed on ``lead_id`` are skipped, as the oversized bucket would cause a straggler task in every
    read. Returns whether each table was ``bucketed``.
    """
    tables = Warehouse(spark, data_dir)
    lead_tables = {
        name: tables.read(name)
        for name in ("leads", *constraints.get_child_tables("leads"))
        if tables.has(name)
    }
    unskewed = {
        name: df
        for name, df in lead_tables.items()
        if measure_crowding(df, ["lead_id"], "id") is None
    }
    tables.commit(
        replace=unskewed,
        buckets=dict.fromkeys(unskewed, BucketSpec("lead_id", buckets)),
    )
    return spark.createDataFrame(
        [(name, name in unskewed) for name in lead_tables],
        "table_name string, bucketed boolean",
    )


def _pending_inserts(tables: Warehouse) -> DataFrame:
    return constraints.get_queued_writes(tables.read("pending_writes"), "insert")


def _pending_delete_requests(
    tables: Warehouse, table: str, audit_table: str
) -> DataFrame:
    """Return delete requests, skipping those already applied so their audit rows are not overwritten with 'unknown'."""
    requests = changes.get_delete_requests(tables.read("pending_writes"), table)
    if not tables.has(audit_table):
        return requests
    deleted = tables.read(audit_table).filter(F.col("outcome") == "deleted")
    return requests.join(
        deleted.join(tables.read(table), requests.columns, "left_anti"),
        requests.columns,
        "left_anti",
    )
