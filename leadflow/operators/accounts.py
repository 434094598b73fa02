"""Account-level aggregations of leads. An account is a trimmed, lowercased company name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import strict_json as J
from leadflow.functions.computed import with_column_no_pushdown
from leadflow.functions.contact_fields import normalize_contact_email
from leadflow.functions.text import fold, null_if_empty, extract_words
from leadflow.operators.grouping import last_per_key
from leadflow.operators.history import (
    get_latest_enrichments,
    get_latest_research_texts,
    get_latest_scores,
    summarize_outreach,
)
from leadflow.operators.skew import skew_join
from leadflow.sources.scratch import materialize


def account() -> Column:
    """Return the lead's normalized company name, or null if it is missing or blank."""
    return null_if_empty(fold("company"))


def with_account(leads: DataFrame) -> DataFrame:
    """Add the ``account`` column and drop leads without a company."""
    return with_column_no_pushdown(leads, "account", fold("company")).filter(
        F.col("account") != ""
    )


def with_tools(enrichments: DataFrame) -> DataFrame:
    """Add ``tools``: the distinct normalized, non-empty strings in ``tech_stack``, or null if not a JSON array."""
    names = F.transform("tools", lambda element: fold(J.as_string(element)))
    tools = F.array_distinct(F.filter(names, lambda name: name != ""))
    return with_column_no_pushdown(
        J.with_json(enrichments, "tools", "tech_stack", J.ARRAY_SCHEMA), "tools", tools
    )


def rollup(leads: DataFrame, scores: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate lead, distinct contact and replied-lead counts, latest-score metrics and the best lead per account."""
    score = F.col("score")
    sort_key = F.when(score.isNotNull(), F.struct(-score.cast("bigint"), "lead_id"))
    return (
        with_account(leads)
        .join(get_latest_scores(scores, "score", "tier"), "lead_id", "left")
        .join(summarize_outreach(members), "lead_id", "left")
        .groupBy("account")
        .agg(
            F.count("*").alias("lead_count"),
            F.count_distinct(normalize_contact_email("email")).alias("contacts"),
            F.count_if(F.col("tier") == "A").alias("tier_a_leads"),
            F.avg(score).alias("avg_score"),
            F.min_by("lead_id", sort_key).alias("best_lead_id"),
            F.count_if("replied").alias("replied_leads"),
        )
    )


def summarize_tool_usage(
    leads: DataFrame, enrichments: DataFrame, scores: DataFrame
) -> DataFrame:
    """Count leads, tier A leads and accounts per tool, using each lead's latest enrichment."""
    tech_stacks = with_tools(get_latest_enrichments(enrichments, "tech_stack")).select(
        "lead_id", "tools"
    )
    return (
        leads.join(tech_stacks, "lead_id")
        .join(get_latest_scores(scores, "tier"), "lead_id", "left")
        .withColumn("account", account())
        .select("account", "tier", F.explode("tools").alias("tool"))
        .groupBy("tool")
        .agg(
            F.count("*").alias("lead_count"),
            F.count_if(F.col("tier") == "A").alias("tier_a_leads"),
            F.count_distinct("account").alias("accounts"),
        )
    )


def build_research_profiles(
    leads: DataFrame, enrichments: DataFrame, members: DataFrame
) -> DataFrame:
    """Build one profile per researched account, with its ``replied`` flag and ``terms``.

    The terms are the distinct words in the account's latest research text, plus the tools in its
    latest non-empty tech stack, formatted as 'tool:<name>'.
    """
    order_cols = ("enriched_at", "id")
    texts = get_latest_research_texts(enrichments, *order_cols)
    tech_stacks = last_per_key(
        with_tools(enrichments).filter(F.size("tools") > 0),
        ["lead_id"],
        order_cols,
        *order_cols,
        "tools",
    )
    tool_terms = F.transform(
        F.coalesce("stack.tools", F.array()),
        lambda name: F.concat(F.lit("tool:"), name),
    )
    return (
        with_account(leads)
        .select("lead_id", "account")
        .join(
            texts.select(
                "lead_id", F.struct(*order_cols, "company_desc").alias("text")
            ),
            "lead_id",
            "left",
        )
        .join(
            tech_stacks.select(
                "lead_id", F.struct(*order_cols, "tools").alias("stack")
            ),
            "lead_id",
            "left",
        )
        .join(summarize_outreach(members), "lead_id", "left")
        .groupBy("account")
        .agg(
            F.count("*").alias("lead_count"),
            F.count_if("contacted").alias("contacted_leads"),
            (F.count_if("replied") > 0).alias("replied"),
            F.max("text").alias("text"),
            F.max("stack").alias("stack"),
        )
        .filter(F.col("text").isNotNull() | F.col("stack").isNotNull())
        .withColumn(
            "terms", F.array_union(extract_words("text.company_desc"), tool_terms)
        )
        .drop("text", "stack")
    )


def rank_lookalikes(profiles: DataFrame) -> DataFrame:
    """Rank accounts that never replied by term similarity to the accounts that did.

    Accounts that replied are combined into one profile vector (Rocchio's method). A term's weight is its
    inverse document frequency times the difference in its prevalence between those accounts and the rest.
    One standard error is subtracted from that difference so rare terms such as town names do not count by
    chance. ``similarity`` is the cosine similarity to the profile, and ``strongest_term`` is its largest
    contributor. The cost is linear because accounts are never compared pairwise.
    """
    profiles = materialize(profiles)
    num_accounts, num_replied = profiles.agg(
        F.count("*"), F.count_if("replied")
    ).first()
    account_terms = profiles.withColumn("term", F.explode("terms")).drop("terms")

    doc_freq = F.count("*")
    replied_doc_freq = F.count_if("replied")
    idf = F.log((num_accounts + 1) / doc_freq)
    replied_scale = 1 / max(num_replied, 1)
    other_scale = 1 / max(num_accounts - num_replied, 1)
    pooled_rate = doc_freq / num_accounts
    rate_diff = (
        replied_doc_freq * replied_scale - (doc_freq - replied_doc_freq) * other_scale
    )
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (replied_scale + other_scale)
    )
    weight = idf * F.greatest(rate_diff - standard_error, F.lit(0.0))
    term_weights = materialize(
        account_terms.groupBy("term").agg(idf.alias("rarity"), weight.alias("appeal"))
    )
    profile_norm = (
        term_weights.agg(F.sqrt(F.sum(F.col("appeal") ** 2))).first()[0] or 1.0
    )

    term_score = F.col("rarity") * F.col("appeal")
    return (
        skew_join(
            account_terms.filter(~F.col("replied")),
            term_weights,
            "term",
            row_id="account",
        )
        .groupBy("account", "lead_count", "contacted_leads")
        .agg(
            F.round(
                F.sum(term_score) / F.sqrt(F.sum(F.col("rarity") ** 2)) / profile_norm,
                6,
            ).alias("similarity"),
            F.max_by(
                "term", F.when(term_score > 0, F.struct(term_score, "term"))
            ).alias("strongest_term"),
        )
        .orderBy(F.desc("similarity"), "account")
    )
