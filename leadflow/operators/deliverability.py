"""Compare email validation results with actual outreach outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.contact_fields import email_domain
from leadflow.operators.grouping import sum_or_zero
from leadflow.operators.history import get_latest_validations, summarize_outreach

THRESHOLD_STEP = 5
HIGHEST_THRESHOLD = 100


def summarize_by_domain(
    leads: DataFrame, validations: DataFrame, members: DataFrame
) -> DataFrame:
    """Count leads, their latest validation results, and contacted and bounced leads per email domain."""
    latest_validations = get_latest_validations(
        validations, "id", "deliverable", "is_catch_all", "mx_found"
    )
    return (
        leads.select("lead_id", email_domain("email").alias("domain"))
        .filter(F.col("domain") != "")
        .join(latest_validations, "lead_id", "left")
        .join(summarize_outreach(members), "lead_id", "left")
        .groupBy("domain")
        .agg(
            F.count("*").alias("lead_count"),
            F.count("id").alias("validated"),
            F.count_if("deliverable").alias("deliverable"),
            F.count_if("is_catch_all").alias("catch_all"),
            F.count_if(~F.col("mx_found")).alias("no_mx"),
            F.count_if("contacted").alias("contacted"),
            F.count_if("bounced").alias("bounced"),
        )
    )


def sweep_thresholds(
    leads: DataFrame, validations: DataFrame, members: DataFrame
) -> DataFrame:
    """Count the leads that pass each verifier score threshold, with and without the catch-all filter.

    Each lead is bucketed once, at the highest threshold it meets. The totals are then a cumulative
    sum in descending threshold order, so the window only covers a few dozen rows.
    """
    score = F.least(F.col("hunter_score"), F.lit(HIGHEST_THRESHOLD))
    latest_validations = get_latest_validations(
        validations, "hunter_score", "is_catch_all"
    ).filter(F.col("hunter_score") >= 0)
    drop_catch_all_values = F.when(F.col("is_catch_all"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    outcome_columns = ("contacted", "bounced", "replied")
    bucket_counts = (
        leads.join(latest_validations, "lead_id")
        .join(summarize_outreach(members), "lead_id", "left")
        .withColumn("drop_catch_all", F.explode(drop_catch_all_values))
        .groupBy((score - score % THRESHOLD_STEP).alias("threshold"), "drop_catch_all")
        .agg(
            F.count("*").alias("passing"),
            *(F.count_if(name).alias(name) for name in outcome_columns),
        )
    )
    threshold_grid = leads.sparkSession.range(
        0, HIGHEST_THRESHOLD + 1, THRESHOLD_STEP, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("threshold"),
        F.explode(F.lit([False, True])).alias("drop_catch_all"),
    )
    cumulative_window = Window.partitionBy("drop_catch_all").orderBy(
        F.desc("threshold")
    )
    count_columns = ("passing", *outcome_columns)
    return (
        threshold_grid.unionByName(bucket_counts, allowMissingColumns=True)
        .groupBy("threshold", "drop_catch_all")
        .agg(*(sum_or_zero(name).alias(name) for name in count_columns))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_columns}
        )
    )
