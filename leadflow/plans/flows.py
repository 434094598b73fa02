"""End-to-end pipelines from intake to CRM export and campaign enrollment.

Each pipeline appends to copies of the stored tables in its output directory and is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.contact_fields import normalize_contact_email
from leadflow.functions.scoring import GOOD_TIERS, check_tiers
from leadflow.operators import contacts
from leadflow.operators.intake import line_ingest_id
from leadflow.operators.qualification import (
    DEFAULT_MODEL_LABEL,
    OUTCOME_COLUMNS,
    QualificationPolicy,
)
from leadflow.operators.replies import DEFAULT_DELIVERABILITY_THRESHOLD
from leadflow.plans.campaigns import enroll_qualified_leads
from leadflow.plans.crm import read_export_tables, write_contacts
from leadflow.plans.intake import ingest_csv, land_csv_files
from leadflow.plans.live import qualify_with_providers
from leadflow.plans.qualification import qualify_feed
from leadflow.schema import NAME_COLUMNS, PHONE_COLUMNS
from leadflow.sources.crm_file import default_export_name
from leadflow.sources.providers import Provider, Providers
from leadflow.sources.scratch import scratch_space
from leadflow.sources.warehouse import Warehouse


def intake_to_crm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_path: str | None = None,
    tiers: Sequence[str] = GOOD_TIERS,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
    reject_catch_all: bool = False,
) -> DataFrame:
    """Qualify the submissions, append them to the stored leads and export the CRM contacts.

    Returns each contact with the selected lead's score and ``is_new`` flag. Score ties favor existing
    leads, since submissions have no first name, last name or phone. With ``reject_catch_all``, emails
    on catch-all domains fail the deliverability check and are excluded from the export.
    """
    check_tiers(tiers)
    output = Warehouse(spark, output_dir, data_dir)
    qualify_feed(
        data_dir, output, QualificationPolicy(threshold, model_label, reject_catch_all)
    )
    return _export_contacts(
        output, output.read("outcomes"), export_path, tiers, reject_catch_all
    )


def intake_to_campaigns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_path: str | None = None,
    tiers: Sequence[str] = GOOD_TIERS,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
    reject_catch_all: bool = True,
) -> DataFrame:
    """Run ``intake_to_crm``, then enroll the qualified leads in their sector's campaigns.

    Catch-all emails are rejected by default. Returns one row per contact and campaign with new enrollments
    for that email, counted in ``new_members``. A contact with none gets one row with an empty ``campaign_id``.
    """
    output_dir = Warehouse(spark, output_dir).root
    filter_options = {"tiers": tiers, "reject_catch_all": reject_catch_all}
    exported = intake_to_crm(
        spark,
        data_dir,
        output_dir,
        export_path=export_path,
        threshold=threshold,
        model_label=model_label,
        **filter_options,
    )
    enrolled = enroll_qualified_leads(spark, data_dir, output_dir, **filter_options)
    enrolled_with_email = enrolled.join(
        _read_lead_emails(Warehouse(spark, output_dir, data_dir)), "lead_id"
    )
    enrollment_counts = enrolled_with_email.groupBy("EMAIL", "campaign_id").agg(
        F.count("*").alias("new_members")
    )
    joined = exported.join(enrollment_counts, "EMAIL", "left").fillna(
        {"campaign_id": "", "new_members": 0}
    )
    return joined.select("EMAIL", "campaign_id", "score", "is_new", "new_members")


def csv_to_crm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    verifier: Provider,
    researcher: Provider,
    scorer: Provider,
    source: str | None = None,
    export_path: str | None = None,
    tiers: Sequence[str] = GOOD_TIERS,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
    reject_catch_all: bool = False,
) -> DataFrame:
    """Ingest CSV lead lists, qualify them with the providers, store the leads and export the CRM contacts.

    Reads ``csv_lines`` and any CSV files under ``source``. Rejected lines go to ``csv_quarantine``, and
    ``list_outcomes`` records the outcome of the rest by file and line. Returns each contact with the selected
    lead's score and ``is_new`` flag, and the number of ``new_leads`` that the lists added for its email.
    """
    check_tiers(tiers)
    output_dir = Warehouse(spark, output_dir).root
    policy = QualificationPolicy(threshold, model_label, reject_catch_all)
    if source:
        land_csv_files(spark, data_dir, output_dir, source=source)
    ingest_csv(spark, data_dir, output_dir)

    output = Warehouse(spark, output_dir, data_dir)
    accepted = output.read("csv_outcomes").filter(F.col("status") == "accepted")
    lines = accepted.select(line_ingest_id(), "line_id", "file_name", "line_no")
    submissions = (
        Warehouse(spark, output_dir)
        .read("submissions")
        .join(lines, "ingest_id", "left_semi")
    )
    qualify_with_providers(
        submissions, output, Providers(verifier, researcher, scorer), policy
    )
    outcomes = output.save(
        "list_outcomes",
        lines.join(output.read("outcomes").select(*OUTCOME_COLUMNS), "ingest_id"),
    )

    new_leads = _read_lead_emails(output).join(
        outcomes.filter("stored"), "lead_id", "left_semi"
    )
    new_lead_counts = new_leads.groupBy("EMAIL").agg(F.count("*").alias("new_leads"))
    exported = _export_contacts(output, outcomes, export_path, tiers, reject_catch_all)
    return exported.join(new_lead_counts, "EMAIL", "left").fillna(0, ["new_leads"])


def _export_contacts(
    output: Warehouse,
    outcomes: DataFrame,
    path: str | None,
    tiers: Sequence[str],
    reject_catch_all: bool,
) -> DataFrame:
    """Export CRM contacts from ``output``, flagging leads marked as stored in ``outcomes`` as new."""
    new_leads = outcomes.filter("stored").select(
        "lead_id", F.col("stored").alias("is_new")
    )
    candidates = contacts.get_export_candidates(
        *read_export_tables(output, reject_catch_all), tiers
    )
    candidates = candidates.join(new_leads, "lead_id", "left").fillna(False, ["is_new"])
    with scratch_space(output.spark) as scratch:
        best_contacts = scratch.keep(
            contacts.best_per_email(candidates, prefer=["is_new"])
        )
        exported = write_contacts(
            best_contacts, path or f"{output.root}/{default_export_name(date.today())}"
        )
        return output.save(
            "exported_contacts",
            exported.select(*NAME_COLUMNS, *PHONE_COLUMNS, "score", "is_new"),
        )


def _read_lead_emails(tables: Warehouse) -> DataFrame:
    return tables.read("leads").select(
        "lead_id", normalize_contact_email("email").alias("EMAIL")
    )
