"""Jobs that audit the scoring model and train cheaper models on its scores and on campaign outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import accounts, predictions, score_audit
from leadflow.plans import period
from leadflow.sources.warehouse import Warehouse


def tier_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored tier against the score bands the model was instructed to use."""
    return score_audit.tier_bands(Warehouse(spark, data_dir).read("scores"))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how tiers and scores change when leads are rescored, within and across model versions."""
    return score_audit.transitions(Warehouse(spark, data_dir).read("scores"))


def score_review_sample(
    spark: SparkSession, data_dir: str, *, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of assessments for manual review, equally sized per model and tier."""
    return score_audit.stratified_sample(
        Warehouse(spark, data_dir).read("scores"), size, seed
    )


def learn_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weights of fit, intent and timing in each model version's overall score."""
    return score_audit.score_weights(Warehouse(spark, data_dir).read("scores"))


def predict_lead_scores(
    spark: SparkSession, data_dir: str, *, train_before: datetime = period.TRAINING_END
) -> DataFrame:
    """Predict scores for newer leads from their attributes, so that unscored leads can be ranked."""
    return predictions.predict_scores(
        *Warehouse(spark, data_dir).read_all("leads", "scores"), train_before
    )


def predict_replies(
    spark: SparkSession, data_dir: str, *, train_before: datetime = period.TRAINING_END
) -> DataFrame:
    """Train on earlier campaign emails and predict the reply probability of each later one."""
    tables = Warehouse(spark, data_dir).read_all(
        "campaign_leads", "leads", "scores", "validations"
    )
    return predictions.predict_replies(*tables, train_before)


def predict_sectors(
    spark: SparkSession, data_dir: str, *, train_before: datetime = period.TRAINING_END
) -> DataFrame:
    """Predict sectors from company research, for newer leads and for older leads with a missing sector."""
    return predictions.predict_sectors(
        *Warehouse(spark, data_dir).read_all("leads", "enrichments"), train_before
    )


def lookalike_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies that have not replied by research and tech stack similarity to those that have."""
    tables = Warehouse(spark, data_dir).read_all(
        "leads", "enrichments", "campaign_leads"
    )
    return accounts.rank_lookalikes(accounts.build_research_profiles(*tables))
