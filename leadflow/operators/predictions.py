"""Models trained on the stored tables. Each trains on rows before a cutoff date and predicts the rest."""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.contact_fields import email_domain
from leadflow.functions.scoring import SUB_SCORES, is_fallback
from leadflow.functions.text import fold, null_if_empty, extract_words
from leadflow.functions.times import timestamp_literal
from leadflow.operators.campaigns import get_sent_emails
from leadflow.operators.history import get_latest_research_texts, get_latest_scores
from leadflow.operators.ordered import as_of_join
from leadflow.operators.skew import skew_join
from leadflow.operators.wide_regression import (
    Objective,
    fit_margins,
    logistic_loss,
    squared_loss,
)
from leadflow.schema import SCORE_RANGE
from leadflow.sources.scratch import materialize

log = logging.getLogger(__name__)

# Minimum hash buckets per distinct feature, so the collision rate does not grow with the data.
SLOTS_PER_TRAIT = 16

# Spark ML broadcasts all weights. Above this feature count, they are partitioned across the executors instead.
BROADCAST_SLOTS = 2**18

# Convergence tolerance (relative change in loss) and iteration limit. A fit that reaches the limit has failed.
TOLERANCE = 1e-5
HOPELESS_ITERATIONS = 5000

# L2 regularization strengths, expressed as pseudo-counts of neutral examples per feature.
SCORE_PRIOR_ROWS = 10.0
REPLY_PRIOR_ROWS = 30.0

# Smoothing for word weights, expressed as a pseudo-count of sector-neutral documents.
WORD_PRIOR_TEXTS = 2

# Bin width used to discretize scores for the reply model.
SCORE_STEP = 10

_MID_SCORE = sum(SCORE_RANGE) / 2


def lead_features() -> Column:
    """Encode a lead's columns as feature tokens such as 'role=head' or 'sector=retail'."""
    values = {
        name: fold(name)
        for name in ("seniority", "sector", "company_size", "source", "company")
    }
    values["domain"] = email_domain("email")
    return F.array_union(
        F.array(
            *(F.concat_ws("=", F.lit(name), value) for name, value in values.items())
        ),
        F.transform(extract_words("role"), lambda word: F.concat(F.lit("role="), word)),
    )


def predict_scores(
    leads: DataFrame, scores: DataFrame, train_before: datetime
) -> DataFrame:
    """Approximate the scoring model by ridge regression of each lead's latest non-fallback score on its features.

    Returns the leads created at or after ``train_before``, with their ``actual_score`` if they have one.
    """
    labels = get_latest_scores(
        scores.filter(F.col("score").isNotNull() & ~is_fallback()), "score"
    )
    examples = materialize(
        leads.filter(F.col("created_at").isNotNull())
        .join(labels, "lead_id", "left")
        .select(
            "lead_id",
            "score",
            "company",
            _is_before_cutoff("created_at", train_before),
            lead_features().alias("traits"),
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )
    examples = _hash_features(examples)
    train_df = examples.filter(F.col("past") & F.col("score").isNotNull())
    test_df = examples.filter(~F.col("past"))

    count, mean, stddev = train_df.agg(
        F.count("*"), F.avg("score"), F.stddev_pop("score")
    ).first()
    if stddev and _width(examples) > BROADCAST_SLOTS:
        objective = Objective(squared_loss, SCORE_PRIOR_ROWS, start=mean)
        predictions = _fit_distributed(
            objective, train_df.withColumnRenamed("score", "label"), test_df
        )
        predictions = predictions.withColumnRenamed("margin", "prediction")
    elif stddev:
        # Spark divides the penalty by the label's standard deviation.
        estimator = LinearRegression(
            labelCol="score",
            regParam=SCORE_PRIOR_ROWS * stddev / count,
            solver="l-bfgs",
        )
        predictions = _fit(estimator, train_df).transform(test_df)
    else:
        predictions = test_df.withColumn(
            "prediction", F.lit(_MID_SCORE if mean is None else mean)
        )
    min_score, max_score = map(F.lit, SCORE_RANGE)
    clipped_score = F.least(F.greatest("prediction", min_score), max_score)
    return predictions.select(
        "lead_id",
        F.col("score").alias("actual_score"),
        clipped_score.alias("predicted_score"),
    )


def predict_replies(
    members: DataFrame,
    leads: DataFrame,
    scores: DataFrame,
    validations: DataFrame,
    train_before: datetime,
) -> DataFrame:
    """Predict the reply probability of each email sent at or after ``train_before``, using logistic regression.

    The inputs are the lead's features and its score and validation as of the send time.
    """
    score_cols = ("score", *SUB_SCORES)
    assessments = scores.filter(~is_fallback()).select(
        "id", "lead_id", "scored_at", *score_cols
    )
    verdicts = validations.select(
        "id", "lead_id", "validated_at", "hunter_score", "deliverable"
    )
    sent = get_sent_emails(members)
    joined = as_of_join(
        sent,
        "lead_id",
        "sent_at",
        assessment=(assessments, "scored_at"),
        verdict=(verdicts, "validated_at"),
    )

    as_of_features = [
        _score_threshold_features(name, F.col("assessment")[name])
        for name in score_cols
    ]
    as_of_features.append(
        _score_threshold_features("verifier", F.col("verdict.hunter_score"))
    )
    as_of_features.append(
        F.array(F.concat_ws("=", F.lit("deliverable"), "verdict.deliverable"))
    )
    features_df = leads.select("lead_id", "company", lead_features().alias("traits"))
    examples = skew_join(
        joined, features_df, "lead_id", row_id="id", origin=sent
    ).select(
        "id",
        "replied",
        "company",
        _is_before_cutoff("sent_at", train_before),
        F.concat("traits", *as_of_features).alias("traits"),
    )
    examples = _hash_features(
        materialize(examples.withColumn("serial", F.monotonically_increasing_id()))
    )
    train_df = examples.filter("past").withColumn(
        "label", F.col("replied").cast("double")
    )
    test_df = examples.filter(~F.col("past"))

    count, reply_count = train_df.agg(F.count("*"), F.count_if("replied")).first()
    if 0 < reply_count < count and _width(examples) > BROADCAST_SLOTS:
        objective = Objective(
            logistic_loss,
            REPLY_PRIOR_ROWS,
            start=math.log(reply_count / (count - reply_count)),
        )
        test_df = _fit_distributed(objective, train_df, test_df)
        probability = 1 / (1 + F.exp(-F.col("margin")))
    elif 0 < reply_count < count:
        test_df = _fit(
            LogisticRegression(regParam=REPLY_PRIOR_ROWS / count), train_df
        ).transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((reply_count + 1) / (count + 2))
    return test_df.select(
        F.col("id").alias("member_id"),
        "replied",
        probability.alias("reply_probability"),
    )


def predict_sectors(
    leads: DataFrame, enrichments: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict the sector of each lead outside the training set from its research text.

    Each word votes for a single sector. Sectors are high-cardinality free text, so neither the model
    size nor the cost per word may grow with their number. Documents with no informative words default
    to the most common sector.
    """
    documents = materialize(
        leads.filter(F.col("created_at").isNotNull())
        .join(get_latest_research_texts(enrichments), "lead_id")
        .select(
            "lead_id",
            null_if_empty(fold("sector")).alias("given_sector"),
            _is_before_cutoff("created_at", train_before),
            F.col("company_desc").alias("text"),
        )
    )
    is_training = F.col("past") & F.col("given_sector").isNotNull()
    # Leads at the same company share a text. Deduplicate so that a large company does not dominate its sector.
    train_df = materialize(
        documents.filter(is_training)
        .select("text", F.col("given_sector").alias("sector"))
        .distinct()
    )
    sector_counts = train_df.groupBy("sector").agg(F.count("*").alias("sector_texts"))
    doc_count, default_sector = sector_counts.agg(
        F.sum("sector_texts"), _argmax("sector", F.col("sector_texts"))
    ).first()

    test_df = documents.filter(~is_training)
    lead_words = test_df.select("lead_id", _explode_words("text"))
    votes = materialize(_word_votes(train_df, sector_counts, doc_count or 1))
    predictions = (
        skew_join(lead_words, votes, "word", row_id="lead_id")
        .groupBy("lead_id", "sector")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("lead_id")
        .agg(_argmax("sector", F.col("votes")).alias("elected"))
    )
    return test_df.join(predictions, "lead_id", "left").select(
        "lead_id",
        "given_sector",
        F.coalesce("elected", F.lit(default_sector)).alias("predicted_sector"),
    )


def _word_votes(
    train_df: DataFrame, sector_counts: DataFrame, doc_count: int
) -> DataFrame:
    """Return each word's most frequent sector, weighted by its lift over that sector's base rate.

    Weights are scaled by one million and rounded up to integers, so sums do not depend on row order.
    """
    top_sectors = (
        train_df.select("sector", _explode_words("text"))
        .groupBy("word", "sector")
        .count()
        .groupBy("word")
        .agg(
            _argmax("sector", F.col("count")).alias("sector"),
            F.max("count").alias("there"),
            F.sum("count").alias("seen"),
        )
    )
    base_rate = F.col("sector_texts") / doc_count
    lift = F.try_divide(
        F.col("there") - F.col("seen") * base_rate,
        (F.col("seen") + WORD_PRIOR_TEXTS) * (1 - base_rate),
    )
    return (
        skew_join(top_sectors, materialize(sector_counts), "sector", row_id="word")
        .filter(lift > 0)
        .select("word", "sector", F.ceil(lift * lift * 1_000_000).alias("weight"))
    )


def _explode_words(text: str) -> Column:
    return F.explode(F.array_distinct(extract_words(text))).alias("word")


def _argmax(name: str, metric: Column) -> Column:
    """Return the value of column ``name`` with the highest ``metric``, breaking ties by the smallest value."""
    return F.min_by(name, F.struct(-metric, name))


def _is_before_cutoff(time: str, train_before: datetime) -> Column:
    return (F.col(time) < timestamp_literal(train_before)).alias("past")


def _hash_features(examples: DataFrame) -> DataFrame:
    vocab_size = examples.filter("past").select(F.explode("traits")).distinct().count()
    num_buckets = 2 ** (SLOTS_PER_TRAIT * vocab_size).bit_length()
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_buckets, binary=True
    ).transform(examples)


def _width(examples: DataFrame) -> int:
    return examples.schema["features"].metadata["ml_attr"]["num_attrs"]


def _fit(estimator: LinearRegression | LogisticRegression, train_df: DataFrame):
    """Fit without standardization, so that regularization shrinks rare features more than common ones."""
    model = estimator.setParams(
        standardization=False, tol=TOLERANCE, maxIter=HOPELESS_ITERATIONS
    ).fit(train_df)
    _require_convergence(model.numFeatures, model.summary.totalIterations)
    return model


def _fit_distributed(
    objective: Objective, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Fit the same model as ``_fit`` and add ``margin`` to ``test_df``. No single process holds all weights."""
    predictions, iterations = fit_margins(
        train_df,
        test_df,
        objective,
        alike="company",
        tolerance=TOLERANCE,
        most_steps=HOPELESS_ITERATIONS,
    )
    _require_convergence(_width(train_df), iterations)
    return predictions


def _require_convergence(num_features: int, iterations: int) -> None:
    if iterations >= HOPELESS_ITERATIONS:
        raise RuntimeError(
            f"the fit did not converge in {HOPELESS_ITERATIONS} iterations"
        )
    log.info("fitted %d features in %d iterations", num_features, iterations)


def _score_threshold_features(name: str, score: Column) -> Column:
    """Encode a score as one token per threshold met, such as 'score>=40'. Nulls are imputed with the midpoint."""
    tokens = [
        f"{name}>={threshold}"
        for threshold in range(SCORE_STEP, max(SCORE_RANGE), SCORE_STEP)
    ]
    num_thresholds_met = F.greatest(
        F.coalesce(score, F.lit(_MID_SCORE)) / SCORE_STEP, F.lit(0)
    ).cast("int")
    return F.slice(F.lit(tokens), 1, num_thresholds_met)
