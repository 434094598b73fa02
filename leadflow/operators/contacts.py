"""Build the CRM contact list from stored leads, with one normalized contact per email address."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.contact_fields import (
    clean_first_name,
    clean_last_name,
    clean_phone,
    normalize_contact_email,
)
from leadflow.functions.scoring import GOOD_TIERS, in_tiers
from leadflow.functions.text import fold
from leadflow.functions.times import timestamp_literal
from leadflow.operators.history import get_deliverable_leads
from leadflow.operators.skew import skew_join
from leadflow.schema import PHONE_COLUMNS

# The export ranks null scores above all others, so null maps to a value just above the 32-bit integer range.
_NULL_SCORE_SENTINEL = 2**31


def normalize_contacts(leads: DataFrame) -> DataFrame:
    """Normalize each lead's email, names and phone to the CRM's formats. The operation is idempotent."""
    return leads.select(
        "lead_id",
        fold("email").alias("email"),
        clean_first_name("first_name").alias("first_name"),
        clean_last_name("last_name").alias("last_name"),
        clean_phone("phone").alias("phone"),
    )


def get_export_candidates(
    leads: DataFrame,
    scores: DataFrame,
    validations: DataFrame,
    tiers: Sequence[str] = GOOD_TIERS,
) -> DataFrame:
    """Return one row per deliverable lead scored in ``tiers``, with its best ``score`` in those tiers.

    Only a lead's best score matters when deduplicating by email, so the cross product of its scores
    and validations is never built.
    """
    return leads.join(get_best_scores(scores, tiers), "lead_id").join(
        get_deliverable_leads(validations), "lead_id"
    )


def get_reachable_leads(leads: DataFrame, validations: DataFrame) -> DataFrame:
    """Return the contact columns of deliverable leads that have an email address."""
    with_email = leads.filter(F.col("email").contains("@")).select(
        "lead_id", "email", "first_name", "last_name", "phone"
    )
    return with_email.join(get_deliverable_leads(validations), "lead_id")


def get_best_scores(scores: DataFrame, tiers: Sequence[str] = GOOD_TIERS) -> DataFrame:
    """Return each lead's best ``score`` within ``tiers``."""
    return (
        scores.filter(in_tiers(tiers))
        .groupBy("lead_id")
        .agg(_best_score().alias("score"))
    )


def precedence_sort_key(*tie_breakers: str, score: str = "score") -> Column:
    """Build the sort key for leads sharing an email: null scores first, then descending score, then tie-breakers."""
    tie_cols = (
        F.col(name).alias(f"tie_{index}") for index, name in enumerate(tie_breakers)
    )
    return F.struct((-_score_sort_value(score)).alias("demerit"), *tie_cols)


def contact_fields() -> list[Column]:
    """Return the cleaned name and phone columns, aliased to the CRM's column names."""
    return [
        clean_first_name("first_name").alias("PRENOM"),
        clean_last_name("last_name").alias("NOM"),
        clean_phone("phone").alias("SMS"),
    ]


def best_per_email(candidates: DataFrame, prefer: Sequence[str] = ()) -> DataFrame:
    """Keep the top-ranked candidate per ``EMAIL``, with ``any_phone`` set if any of them has a usable phone.

    Score ties are broken by the lowest values in the ``prefer`` columns, then by the lowest ``lead_id``.
    Candidates without an email are grouped into one extra row with a null ``EMAIL``. That row is not a
    contact, but its phones still count when deciding whether the export includes phone columns.
    """
    candidate = F.struct(
        "first_name", "last_name", "phone", "lead_id", "score", *prefer
    )
    return (
        candidates.groupBy(normalize_contact_email("email").alias("EMAIL"))
        .agg(
            F.min_by(candidate, precedence_sort_key(*prefer, "lead_id")).alias(
                "winner"
            ),
            F.bool_or(clean_phone("phone") != "").alias("any_phone"),
        )
        .select("EMAIL", "any_phone", "winner.*")
        .select("EMAIL", *contact_fields(), "lead_id", "score", *prefer, "any_phone")
    )


def has_usable_phone(contacts: DataFrame) -> bool:
    """Return whether the export needs phone columns, given the output of ``best_per_email``."""
    return not contacts.filter("any_phone").isEmpty()


def with_phone_channels(contacts: DataFrame, populate: bool) -> DataFrame:
    """Copy ``SMS`` into every CRM phone column if ``populate`` is true, otherwise set them all to null."""
    return contacts.withColumns(
        {channel: F.when(F.lit(populate), F.col("SMS")) for channel in PHONE_COLUMNS}
    )


def sort_for_export(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort by descending score, nulls first. Breaking all ties lets a frequent score span partitions, avoiding skew."""
    return df.orderBy(F.desc_nulls_first("score"), "lead_id", *tie_breakers)


def find_changed_contacts(
    leads: DataFrame,
    scores: DataFrame,
    validations: DataFrame,
    since: datetime,
    tiers: Sequence[str] = GOOD_TIERS,
) -> DataFrame:
    """Return the contacts that were 'added' or 'changed' relative to the export as of ``since``.

    The previous export is rebuilt from scores and validations with an earlier or null timestamp. Both exports
    are computed in one pass, since every lead in the previous export is also a candidate in the current one.
    """

    def is_before_cutoff(timestamp_col: str) -> Column:
        return F.coalesce(F.col(timestamp_col) < timestamp_literal(since), F.lit(True))

    scored = (
        scores.filter(in_tiers(tiers))
        .groupBy("lead_id")
        .agg(
            _best_score().alias("score"),
            _best_score(among=is_before_cutoff("scored_at")).alias("score_then"),
            F.bool_or(is_before_cutoff("scored_at")).alias("scored_then"),
        )
    )
    deliverable = (
        validations.filter("deliverable")
        .groupBy("lead_id")
        .agg(F.bool_or(is_before_cutoff("validated_at")).alias("reachable_then"))
    )
    previous_sort_key = F.when(
        F.col("scored_then") & F.col("reachable_then"),
        precedence_sort_key("lead_id", score="score_then"),
    )
    return (
        leads.filter(F.col("email").contains("@"))
        .join(scored, "lead_id")
        .join(deliverable, "lead_id")
        .withColumn("shown", F.struct(*contact_fields()))
        .groupBy(fold("email").alias("EMAIL"))
        .agg(
            F.min_by(
                F.struct("shown", "lead_id", "score"), precedence_sort_key("lead_id")
            ).alias("now"),
            F.min_by("shown", previous_sort_key).alias("shown_then"),
        )
        .filter(~F.col("now.shown").eqNullSafe(F.col("shown_then")))
        .select(
            "EMAIL",
            F.when(F.col("shown_then").isNull(), "added")
            .otherwise("changed")
            .alias("change_type"),
            "now.shown.*",
            "now.lead_id",
            "now.score",
        )
    )


def explain_export_exclusions(
    leads: DataFrame,
    scores: DataFrame,
    validations: DataFrame,
    tiers: Sequence[str] = GOOD_TIERS,
) -> DataFrame:
    """Return each lead's first exclusion reason or, if it is eligible, the lead exported for its email address."""
    scored = scores.groupBy("lead_id").agg(
        (F.count_if(in_tiers(tiers)) > 0).alias("in_tier"),
        _best_score(among=in_tiers(tiers)).alias("score"),
    )
    validated = validations.groupBy("lead_id").agg(
        (F.count_if("deliverable") > 0).alias("deliverable")
    )
    exclusion_reason = (
        F.when(F.col("in_tier").isNull(), "unscored")
        .when(~F.col("in_tier"), "low_tier")
        .when(F.col("deliverable").isNull(), "unvalidated")
        .when(~F.col("deliverable"), "undeliverable")
        .when(F.col("address").isNull(), "bad_email")
    )
    lead_emails = leads.select(
        "lead_id", normalize_contact_email("email").alias("address")
    )
    checked = (
        lead_emails.join(scored, "lead_id", "left")
        .join(validated, "lead_id", "left")
        .withColumn("hurdle", exclusion_reason)
    )
    is_eligible = F.col("hurdle").isNull()
    best_leads = (
        checked.filter(is_eligible)
        .groupBy("address")
        .agg(F.min_by("lead_id", precedence_sort_key("lead_id")).alias("winner"))
    )
    dedup_outcome = F.when(F.col("lead_id") == F.col("winner"), "exported").otherwise(
        "duplicate"
    )
    return skew_join(
        checked, best_leads, "address", "left", row_id="lead_id", origin=lead_emails
    ).select(
        "lead_id",
        F.coalesce("hurdle", dedup_outcome).alias("outcome"),
        F.when(is_eligible, F.col("winner")).alias("winner_lead_id"),
    )


def _score_sort_value(score: str = "score") -> Column:
    return F.coalesce(F.col(score).cast("bigint"), F.lit(_NULL_SCORE_SENTINEL))


def _best_score(among: Column | None = None) -> Column:
    sort_value = (
        _score_sort_value() if among is None else F.when(among, _score_sort_value())
    )
    return F.nullif(F.max(sort_value), F.lit(_NULL_SCORE_SENTINEL)).cast("int")
