"""Totals and breakdowns of the stored leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.contact_fields import normalize_contact_email
from leadflow.functions.scoring import in_tiers, mean_to_one_decimal
from leadflow.functions.text import or_empty, strip
from leadflow.functions.times import calendar_day
from leadflow.operators.grouping import sum_or_zero, with_subtotals

# Default dashboard metrics for an unscored lead. The metrics are additive across segments and batches.
# The dashboard counts a lead once per score, and once if it has none.
UNSCORED_METRICS = {
    "total": 1,
    "tier_a": 0,
    "tier_b": 0,
    "score_sum": 0,
    "score_count": 0,
}
METRIC_COLUMNS = tuple(UNSCORED_METRICS)

PROFILED_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "company",
    "role",
    "sector",
)

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 8 KB per group.
SKETCH_BITS = 14


def score_tallies(scores: DataFrame) -> DataFrame:
    """Aggregate metrics for each scored lead. ``total`` is the lead's number of score rows."""
    return scores.groupBy("lead_id").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("tier") == "A").alias("tier_a"),
        F.count_if(F.col("tier") == "B").alias("tier_b"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("score_count"),
    )


def lead_metrics(leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Join every lead to its score metrics, using defaults for unscored leads."""
    return leads.join(score_tallies(scores), "lead_id", "left").fillna(UNSCORED_METRICS)


def sum_columns(*columns: str) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in columns]


def with_avg_score(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(
        "avg_score", mean_to_one_decimal(F.col("score_sum"), F.col("score_count"))
    )


def drop_avg_inputs(totals: DataFrame) -> DataFrame:
    """Drop the intermediate columns used to compute ``avg_score``."""
    return totals.drop("score_sum", "score_count")


def dashboard_totals(leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row with ``total``, ``tier_a``, ``tier_b`` and ``avg_score``. The average includes fallback zeros."""
    return drop_avg_inputs(
        with_avg_score(lead_metrics(leads, scores).agg(*sum_columns(*METRIC_COLUMNS)))
    )


def unscored_totals(leads: DataFrame) -> DataFrame:
    """Return the metric totals with every lead treated as unscored."""
    metrics = leads.select(
        *(F.lit(value).alias(name) for name, value in UNSCORED_METRICS.items())
    )
    return with_avg_score(metrics.agg(*sum_columns(*METRIC_COLUMNS)))


def apply_metric_deltas(
    totals: DataFrame, leads: DataFrame, old_metrics: DataFrame, new_metrics: DataFrame
) -> DataFrame:
    """Incrementally update ``totals`` with the change from ``old_metrics`` for each lead in ``new_metrics``."""
    previous = old_metrics.join(new_metrics, "lead_id", "left_semi").select(
        "lead_id", F.struct(*METRIC_COLUMNS).alias("earlier")
    )
    delta_cols = (
        (
            F.coalesce(name, F.lit(default))
            - F.coalesce(f"earlier.{name}", F.lit(default))
        ).alias(name)
        for name, default in UNSCORED_METRICS.items()
    )
    deltas = (
        leads.join(new_metrics, "lead_id")
        .join(previous, "lead_id", "left")
        .select(*delta_cols)
    )
    return with_avg_score(
        totals.select(*METRIC_COLUMNS)
        .unionByName(deltas)
        .agg(*sum_columns(*METRIC_COLUMNS))
    )


def totals_by_segment(leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate dashboard metrics and lead counts by sector and source, with subtotals."""
    measures = sum_columns("total", "lead_count", *METRIC_COLUMNS[1:])
    segment_totals = (
        lead_metrics(leads, scores)
        .withColumn("lead_count", F.lit(1))
        .groupBy(or_empty("sector").alias("sector"), or_empty("source").alias("source"))
        .agg(*measures)
    )
    return drop_avg_inputs(
        with_avg_score(with_subtotals(segment_totals, "sector", "source", *measures))
    )


def audience_size(leads: DataFrame) -> DataFrame:
    """Count leads and estimate distinct contacts by sector and month. Subtotals merge the groups' HLL sketches."""
    month = or_empty(F.date_format(calendar_day("created_at"), "yyyy-MM"))
    group_sketches = (
        leads.filter(F.col("email").contains("@"))
        .groupBy(or_empty("sector").alias("sector"), month.alias("month"))
        .agg(
            F.count("*").alias("lead_count"),
            F.hll_sketch_agg(normalize_contact_email("email"), SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    contacts = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contacts")
    return with_subtotals(
        group_sketches, "sector", "month", *sum_columns("lead_count"), contacts
    )


def daily_trend(leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Count new and good-tier leads per day, with seven-day rolling and cumulative sums of new leads.

    Covers every date from the first lead to the last, filling gaps with zero counts.
    """
    good_leads = (
        scores.filter(in_tiers())
        .select("lead_id")
        .distinct()
        .withColumn("good", F.lit(True))
    )
    daily_counts = (
        leads.filter(F.col("created_at").isNotNull())
        .join(good_leads, "lead_id", "left")
        .groupBy(calendar_day("created_at").alias("busy_day"))
        .agg(F.count("*").alias("new_leads"), F.count("good").alias("good_leads"))
    )
    # Unpartitioned windows are safe here: there is at most one row per calendar day, regardless of lead volume.
    gap_end = F.coalesce(
        F.date_sub(F.lead("busy_day").over(Window.orderBy("busy_day")), 1), "busy_day"
    )
    has_leads = F.col("day") == F.col("busy_day")
    by_day = Window.orderBy("day")
    return (
        daily_counts.withColumn("until", gap_end)
        .withColumn("day", F.explode(F.sequence("busy_day", "until")))
        .select(
            "day",
            *(
                F.when(has_leads, F.col(name)).otherwise(0).alias(name)
                for name in ("new_leads", "good_leads")
            ),
        )
        .withColumn("new_leads_7d", F.sum("new_leads").over(by_day.rowsBetween(-6, 0)))
        .withColumn(
            "running_total",
            F.sum("new_leads").over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )


def field_completeness(leads: DataFrame) -> DataFrame:
    """Profile each field by source: lead, null, blank and exact distinct counts, plus the maximum length."""
    value = F.col("value")
    value_count = F.col("count")
    return (
        leads.withColumn("source", or_empty("source"))
        .unpivot("source", list(PROFILED_FIELDS), "field", "value")
        .groupBy("source", "field", "value")
        .count()
        .groupBy("source", "field")
        .agg(
            F.sum(value_count).alias("lead_count"),
            sum_or_zero(F.when(value.isNull(), value_count)).alias("null_count"),
            sum_or_zero(F.when(strip(value) == "", value_count)).alias("blank_count"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
