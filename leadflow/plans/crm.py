"""CRM export jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.scoring import GOOD_TIERS
from leadflow.operators import contacts
from leadflow.operators.campaigns import get_suppressed_emails
from leadflow.operators.qualification import is_catch_all
from leadflow.plans import period
from leadflow.schema import NAME_COLUMNS, PHONE_COLUMNS
from leadflow.sources.crm_file import default_export_name, read_crm_file, write_crm_file
from leadflow.sources.scratch import materialize, new_scratch_path
from leadflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORT_TABLES = ("leads", "scores", "validations")


def crm_contacts(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    *,
    tiers: Sequence[str] = GOOD_TIERS,
    single_file: bool = False,
    phones: bool | None = None,
    reject_catch_all: bool = False,
) -> DataFrame:
    """Export deliverable leads in the given tiers as one normalized contact per email, highest score first.

    Overwrites any existing export at ``output_path``, which defaults to a name based on today's date.
    Phone columns are included if any qualifying lead has a usable number, unless overridden by ``phones``.
    With ``reject_catch_all``, validations on catch-all domains are ignored.
    Returns the exported contacts.
    """
    candidates = contacts.get_export_candidates(
        *read_export_tables(Warehouse(spark, data_dir), reject_catch_all), tiers
    )
    best_contacts = materialize(contacts.best_per_email(candidates))
    exported = write_contacts(
        best_contacts,
        output_path or _default_path(spark, single_file),
        single_file,
        phones,
    )
    return exported.select(*NAME_COLUMNS, *PHONE_COLUMNS)


def crm_csv(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    *,
    tiers: Sequence[str] = GOOD_TIERS,
    single_file: bool = False,
    phones: bool | None = None,
) -> DataFrame:
    """Run the ``crm_contacts`` export and return each contact's CSV record exactly as written."""
    path = output_path or _default_path(spark, single_file)
    crm_contacts(
        spark, data_dir, path, tiers=tiers, single_file=single_file, phones=phones
    )
    return read_crm_file(spark, path).select("EMAIL", "record")


def crm_export_delta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = period.LAST_CRM_EXPORT,
    tiers: Sequence[str] = GOOD_TIERS,
) -> DataFrame:
    """Export only the contacts that are new or changed since an earlier export, for the CRM to upsert.

    Writes the ``crm_changes`` table and a CRM-format export named ``crm-changes-since-<YYYYMMDD>``.
    """
    changes = contacts.find_changed_contacts(
        *Warehouse(spark, data_dir).read_all(*EXPORT_TABLES), since, tiers
    )
    output = Warehouse(spark, output_dir)
    changes = output.save("crm_changes", changes)
    write_contacts(
        changes, f"{output.root}/crm-changes-since-{since:%Y%m%d}", phones=True
    )
    return changes.drop("lead_id", "score")


def crm_suppression_list(
    spark: SparkSession, data_dir: str, *, tiers: Sequence[str] = GOOD_TIERS
) -> DataFrame:
    """Return the bounced or unsubscribed emails that the CRM should suppress.

    The export filters only on scores and validations, so it may include these emails. ``exported`` flags those it does.
    """
    tables = Warehouse(spark, data_dir)
    best_contacts = contacts.best_per_email(
        contacts.get_export_candidates(*tables.read_all(*EXPORT_TABLES), tiers)
    )
    exported = best_contacts.select(
        F.col("EMAIL").alias("email"), F.lit(True).alias("exported")
    )
    suppressed = get_suppressed_emails(*tables.read_all("campaign_leads", "leads"))
    return suppressed.join(exported, "email", "left").fillna(False)


def export_exclusions(
    spark: SparkSession, data_dir: str, *, tiers: Sequence[str] = GOOD_TIERS
) -> DataFrame:
    """Report whether each stored lead is exported and, if not, the exclusion reason."""
    return contacts.explain_export_exclusions(
        *Warehouse(spark, data_dir).read_all(*EXPORT_TABLES), tiers
    )


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored lead's email, names and phone, normalized for the CRM."""
    return contacts.normalize_contacts(Warehouse(spark, data_dir).read("leads"))


def read_export_tables(tables: Warehouse, reject_catch_all: bool) -> list[DataFrame]:
    """Read leads, scores and validations, optionally filtering out catch-all validations."""
    leads, scores, validations = tables.read_all(*EXPORT_TABLES)
    return [
        leads,
        scores,
        validations.filter(~is_catch_all()) if reject_catch_all else validations,
    ]


def write_contacts(
    best_contacts: DataFrame,
    path: str,
    single_file: bool = False,
    phones: bool | None = None,
) -> DataFrame:
    """Write a materialized ``best_per_email`` result as a CRM file, log the row count and return the contacts."""
    phones = contacts.has_usable_phone(best_contacts) if phones is None else phones
    contacts_with_email = contacts.with_phone_channels(
        best_contacts.dropna(subset="EMAIL"), phones
    )
    export_rows = contacts.sort_for_export(contacts_with_email).select(
        *NAME_COLUMNS, *(PHONE_COLUMNS if phones else ())
    )
    write_crm_file(export_rows, path, single_file)
    log.info("exported %d contacts to %s", contacts_with_email.count(), path)
    return contacts_with_email


def _default_path(spark: SparkSession, single_file: bool) -> str:
    return f"{new_scratch_path(spark, 'export')}/{default_export_name(date.today(), single_file)}"
