"""Deduplication and entity resolution jobs for leads and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import duplicates
from leadflow.operators.intake import accepted_leads
from leadflow.sources.warehouse import Warehouse


def merge_duplicate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge leads that share an email into one record with the latest non-empty value of each contact field."""
    return duplicates.merge_by_email(Warehouse(spark, data_dir).read("leads"))


def returning_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each accepted submission's sender has submitted before or is already a stored lead."""
    submissions, leads = Warehouse(spark, data_dir).read_all("submissions", "leads")
    return duplicates.find_returning_submitters(accepted_leads(submissions), leads)


def resolve_lead_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group leads into identities by transitively matching on email, phone or profile URL."""
    return duplicates.resolve_identities(Warehouse(spark, data_dir).read("leads"))


def cluster_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled company names to a canonical name so each company is researched and counted once."""
    return duplicates.cluster_company_names(Warehouse(spark, data_dir).read("leads"))
