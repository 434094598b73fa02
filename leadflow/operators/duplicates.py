"""Deduplication and entity resolution for leads and company names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.contact_fields import clean_phone, normalize_contact_email
from leadflow.functions.text import fold, null_if_empty, strip
from leadflow.operators.components import connected_components, build_star_links
from leadflow.operators.skew import with_previous_values, skew_join
from leadflow.sources.scratch import materialize, scratch_space

MERGED_FIELDS = ("first_name", "last_name", "phone", "company", "role")

# Only a complete phone number (country code plus nine digits) is a usable match key.
FULL_PHONE_DIGITS = 11

# Fuzzy matching shorter names at edit distance 1 produces too many false positives.
MIN_LINKED_NAME_LENGTH = 6


def merge_by_email(leads: DataFrame) -> DataFrame:
    """Deduplicate leads by email, keeping the oldest lead's ``lead_id`` and each field's latest non-blank value."""
    creation_order = F.struct("created_at", "id")
    latest_values = (
        strip(F.max_by(name, F.when(strip(name) != "", creation_order))).alias(name)
        for name in MERGED_FIELDS
    )
    return (
        leads.filter(F.col("email").contains("@"))
        .groupBy(fold("email").alias("email"))
        .agg(
            F.min_by("lead_id", creation_order).alias("lead_id"),
            F.count("*").alias("lead_count"),
            *latest_values,
        )
    )


def find_returning_submitters(
    accepted_submissions: DataFrame, leads: DataFrame
) -> DataFrame:
    """Number accepted submissions per email in arrival order and match them to existing leads by email."""
    submissions = materialize(
        accepted_submissions.select(
            "ingest_id", "received_at", F.lower("email").alias("email")
        )
    )
    leads_by_email = leads.groupBy(fold("email").alias("email")).agg(
        F.count("*").alias("stored_leads"),
        F.min_by("lead_id", "id").alias("known_lead_id"),
    )
    numbered = with_previous_values(
        submissions, "email", ["received_at", "ingest_id"], "received_at"
    )
    return skew_join(
        numbered,
        leads_by_email,
        "email",
        "left",
        row_id="ingest_id",
        origin=submissions,
    ).select(
        "ingest_id",
        "email",
        F.col("position").alias("submission_number"),
        "previous_received_at",
        F.coalesce("stored_leads", F.lit(0)).alias("stored_leads"),
        "known_lead_id",
    )


def resolve_identities(leads: DataFrame) -> DataFrame:
    """Cluster leads that are transitively connected by a shared email, phone number or LinkedIn URL.

    ``identity_id`` is the smallest ``lead_id`` in the cluster and ``identity_size`` is its lead count.
    """
    identifiers = {
        "email": normalize_contact_email("email"),
        "phone": F.regexp_substr(
            clean_phone("phone"), F.lit(f"^.{{{FULL_PHONE_DIGITS}}}$")
        ),
        "link": null_if_empty(fold("linkedin_url")),
    }
    tokens = F.array(
        *(F.concat(F.lit(f"{kind}:"), value) for kind, value in identifiers.items())
    )
    lead_tokens = leads.select(
        F.col("lead_id").alias("node"), F.explode(tokens).alias("token")
    ).dropna()

    with scratch_space(leads.sparkSession) as scratch:
        components = connected_components(build_star_links(scratch.keep(lead_tokens)))
    identities = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    linked_leads = skew_join(
        components, identities, "component", row_id="node"
    ).withColumnRenamed("node", "lead_id")
    return leads.join(linked_leads, "lead_id", "left").select(
        "lead_id",
        F.coalesce("smallest", "lead_id").alias("identity_id"),
        F.coalesce("size", F.lit(1)).alias("identity_size"),
    )


def cluster_company_names(leads: DataFrame) -> DataFrame:
    """Cluster normalized company names transitively at edit distance 1 and map each to the most common spelling."""
    name_counts = leads.groupBy(fold("company").alias("name")).agg(
        F.count("*").alias("lead_count")
    )
    names = materialize(name_counts.filter(F.col("name") != ""))
    with scratch_space(leads.sparkSession) as scratch:
        components = connected_components(
            build_single_edit_links(scratch.keep(find_shared_deletion_variants(names)))
        )

    linked_names = materialize(
        names.join(components.withColumnRenamed("node", "name"), "name")
    )
    clusters = linked_names.groupBy("component").agg(
        F.min_by("name", F.struct(-F.col("lead_count"), "name")).alias("canonical"),
        F.count("*").alias("size"),
    )
    name_mapping = skew_join(linked_names, clusters, "component", row_id="name").select(
        "name", "canonical", "size"
    )
    return names.join(name_mapping, "name", "left").select(
        "name",
        "lead_count",
        F.coalesce("canonical", "name").alias("canonical_name"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def find_shared_deletion_variants(names: DataFrame) -> DataFrame:
    """Return the deletion variants that occur more than once.

    ``shortened`` is ``name`` with the code point at position ``place`` deleted (0 means no deletion).

    Two names are at edit distance 1 if and only if deleting the same position from both, or one
    position from the longer, makes them equal. Nearly all variants are unique, so they are first
    compared as hashes in fixed-width rows, and only the duplicates are rebuilt as strings. A variant
    has at most one source name per position and character, which keeps the groups small.
    """
    name, position = F.col("name"), F.col("place")
    variant = F.when(position == 0, name).otherwise(
        F.overlay(name, F.lit(""), position, F.lit(1))
    )
    eligible_names = names.filter(F.length(name) >= MIN_LINKED_NAME_LENGTH).withColumn(
        "name_hash", F.xxhash64(name)
    )
    shared_variants = (
        eligible_names.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.length(name)))
        )
        .select("name_hash", position, F.xxhash64(variant).alias("text_hash"))
        .withColumn("sources", F.count("*").over(Window.partitionBy("text_hash")))
        .filter(F.col("sources") > 1)
    )
    return eligible_names.join(shared_variants, "name_hash").select(
        name, position, variant.alias("shortened")
    )


def build_single_edit_links(variants: DataFrame) -> DataFrame:
    """Build edges connecting all names that differ by one inserted, deleted or substituted code point."""
    originals = variants.filter(F.col("place") == 0).select("shortened")
    deletions = variants.filter(F.col("place") > 0).withColumnRenamed("name", "node")
    insertion_edges = deletions.join(originals, "shortened").select(
        "node", F.col("shortened").alias("neighbor")
    )
    substitution_edges = build_star_links(
        deletions.select("node", F.concat_ws(":", "place", "shortened").alias("token"))
    )
    return insertion_edges.unionByName(substitution_edges)
