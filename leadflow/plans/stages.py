"""Individual pipeline stages, exposed for inspecting intermediate results.

They use the same operators as qualification, the CRM export and the dashboard, so their output
matches the intermediate data in those jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.scoring import GOOD_TIERS, in_tiers
from leadflow.functions.text import fold
from leadflow.operators import contacts, intake, listings, qualification
from leadflow.plans.crm import EXPORT_TABLES, crm_contacts
from leadflow.plans.qualification import dry_run, qualify_feed, read_reply_logs
from leadflow.plans.reports import lead_stats
from leadflow.schema import NOW, STORED_TABLES
from leadflow.sources.warehouse import Warehouse


def table_scan(
    spark: SparkSession, data_dir: str, *, table: str = "leads"
) -> DataFrame:
    """Read a table's current snapshot (base Parquet data plus all committed changes) with its declared schema."""
    return Warehouse(spark, data_dir).read(table)


def apply_lead_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lead fields from JSON object payloads, applying defaults to missing fields but not explicit nulls."""
    submissions = intake.deduplicate_submissions(
        table_scan(spark, data_dir, table="submissions")
    )
    return (
        intake.screen_direct_records(submissions)
        .filter("accepted")
        .select("ingest_id", *intake.LEAD_FIELDS)
    )


def intake_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt for each accepted submission."""
    return intake.receipts(_read_accepted_leads(spark, data_dir))


def capture_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``raw_data`` JSON record for each accepted submission."""
    return _read_accepted_leads(spark, data_dir).select("ingest_id", intake.raw_data())


def attach_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accepted submission to its email verification result."""
    leads = _read_accepted_leads(spark, data_dir).select("ingest_id", "email")
    return qualification.attach_verdicts(
        leads, _read_parsed_replies(spark, data_dir).verdicts
    ).drop("rejection")


def deliverability_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted submissions with a deliverable email, which proceed to enrichment and scoring."""
    deliverable = qualification.filter_deliverable_leads(
        _read_accepted_leads(spark, data_dir),
        _read_parsed_replies(spark, data_dir).verdicts,
    )
    return deliverable.select("ingest_id", *intake.LEAD_FIELDS)


def attach_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deliverable submission to its company enrichment."""
    leads = deliverability_gate(spark, data_dir).select("ingest_id", "company")
    enriched = qualification.attach_research(
        leads,
        _read_parsed_replies(spark, data_dir).research,
        _read_accepted_leads(spark, data_dir),
    )
    return enriched.select(
        "company",
        "ingest_id",
        "research_outcome",
        *qualification.research_text_columns(),
    )


def attach_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deliverable submission to the model's parsed assessment, with nulls if there is none."""
    leads = deliverability_gate(spark, data_dir)
    assessments = _read_parsed_replies(spark, data_dir).assessments
    return qualification.attach_assessments(leads, assessments).select(
        "ingest_id", "answer.*"
    )


def lead_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualification outcome for each accepted submission without storing anything."""
    return (
        dry_run(Warehouse(spark, data_dir))
        .filter("accepted")
        .select(*qualification.OUTCOME_COLUMNS)
    )


def append_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run qualification and return the resulting ``leads`` table, without ``id`` and audit timestamps."""
    return _qualify_and_read_table(spark, data_dir, output_dir, "leads")


def append_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run qualification and return the resulting ``scores`` table, without ``id`` and audit timestamps."""
    return _qualify_and_read_table(spark, data_dir, output_dir, "scores")


def append_validations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run qualification and return the resulting ``validations`` table, without ``id`` and audit timestamps."""
    return _qualify_and_read_table(spark, data_dir, output_dir, "validations")


def append_enrichments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run qualification and return the resulting ``enrichments`` table, without ``id`` and audit timestamps."""
    return _qualify_and_read_table(spark, data_dir, output_dir, "enrichments")


def filter_tiers(
    spark: SparkSession, data_dir: str, *, tiers: Sequence[str] = GOOD_TIERS
) -> DataFrame:
    """Return the scores eligible for export: those whose stored tier is in ``tiers``."""
    return table_scan(spark, data_dir, table="scores").filter(in_tiers(tiers))


def filter_deliverable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validations eligible for export: those marked deliverable."""
    return table_scan(spark, data_dir, table="validations").filter("deliverable")


def normalize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's email, trimmed and lowercased."""
    return contacts.normalize_contacts(table_scan(spark, data_dir)).select(
        "lead_id", "email"
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's trimmed first name and uppercased last name."""
    return contacts.normalize_contacts(table_scan(spark, data_dir)).select(
        "lead_id", "first_name", "last_name"
    )


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's phone number as digits with the country code, or '' if it has no valid number."""
    return contacts.normalize_contacts(table_scan(spark, data_dir)).select(
        "lead_id", "phone"
    )


def contact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map qualifying leads to the CRM email and name columns, before email validation and deduplication."""
    return _candidate_contacts(spark, data_dir).drop("SMS")


def filter_contact_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``contact_columns`` rows whose email contains '@'."""
    return contact_columns(spark, data_dir).filter(F.col("EMAIL").contains("@"))


def any_valid_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row flagging whether any qualifying lead has a valid phone, enabling the export's phone columns."""
    return _candidate_contacts(spark, data_dir).agg(
        (F.count_if(F.col("SMS") != "") > 0).alias("any_phone")
    )


def phone_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``contact_columns`` rows with the three phone columns, which are null if no phone is valid."""
    has_valid_phone = any_valid_phone(spark, data_dir).first().any_phone
    return contacts.with_phone_channels(
        _candidate_contacts(spark, data_dir), has_valid_phone
    )


def dedup_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate export candidates by email, returning the top-ranked lead and its score for each."""
    deduplicated = contacts.best_per_email(_read_export_candidates(spark, data_dir))
    return deduplicated.dropna(subset="EMAIL").select("EMAIL", "lead_id", "score")


def order_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying leads with their best score in export order: score descending, nulls first."""
    return contacts.sort_for_export(
        _read_export_candidates(spark, data_dir).select("lead_id", "score")
    )


def export_count(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run the CRM export and count its contacts."""
    return crm_contacts(spark, data_dir, output_path).agg(
        F.count("*").alias("contacts")
    )


def leads_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join leads to scores as the dashboard does: one row per score, or one with nulls for an unscored lead."""
    leads, scores = Warehouse(spark, data_dir).read_all("leads", "scores")
    return listings.join_scores(leads, scores, "left").select(
        "lead_id", "score", "tier"
    )


def order_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``leads_with_scores`` rows sorted by score descending, nulls last."""
    lead_scores = listings.join_scores(
        *Warehouse(spark, data_dir).read_all("leads", "scores"), "left"
    )
    return listings.sort_by_score(lead_scores, "score_id").select(
        "lead_id", "score", "tier"
    )


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the dashboard's row count."""
    return lead_stats(spark, data_dir).select("total")


def count_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the dashboard's tier A and B counts."""
    return lead_stats(spark, data_dir).select("tier_a", "tier_b")


def average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the dashboard's average score."""
    return lead_stats(spark, data_dir).select("avg_score")


def _read_accepted_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.accepted_leads(table_scan(spark, data_dir, table="submissions"))


def _read_parsed_replies(
    spark: SparkSession, data_dir: str
) -> qualification.ParsedReplies:
    return qualification.ParsedReplies.from_logs(
        read_reply_logs(Warehouse(spark, data_dir)), qualification.QualificationPolicy()
    )


def _qualify_and_read_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    output = qualify_feed(
        data_dir, Warehouse(spark, output_dir), qualification.QualificationPolicy()
    )
    return output.read(table).drop(
        "id",
        *(field.name for field in STORED_TABLES[table].fields if field.default == NOW),
    )


def _read_export_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.get_export_candidates(
        *Warehouse(spark, data_dir).read_all(*EXPORT_TABLES)
    )


def _candidate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_export_candidates(spark, data_dir).select(
        "lead_id", fold("email").alias("EMAIL"), *contacts.contact_fields()
    )
