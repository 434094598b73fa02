"""Tests for score audits and models against NumPy, brute-force results and held-out data. Inline rows are synthetic."""

import logging
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import Estimator

from leadflow.operators import predictions
from leadflow.plans import models
from leadflow.plans.period import TRAINING_END
from tests.support import INPUT_TABLES, at, lead, read_rows, collect_sorted_tuples

SCORE_COLUMNS = ("fit_score", "intent_score", "timing_score", "score")
PAST = at(days=-100)


def roc_auc(labels, probabilities):
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    return (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2


def test_tier_band_boundaries(spark, tables):
    data_dir = tables(
        scores=[{"score": score, "tier": "B"} for score in (49, 50, 79, 80, None)]
    )
    bands = [
        row[-2:] for row in collect_sorted_tuples(models.tier_bands(spark, data_dir))
    ]
    assert bands == [("C", True), ("B", False), ("B", False), ("A", True), (None, None)]


def test_weights_match_numpy_least_squares(spark, medium_dir):
    rows_by_model = defaultdict(list)
    for row in read_rows(medium_dir, "scores"):
        if row["rationale"] != "Scoring failed" and all(
            row[name] in range(101) for name in SCORE_COLUMNS
        ):
            rows_by_model[row["model_used"] or ""].append(
                [1, *(row[name] for name in SCORE_COLUMNS)]
            )
    fits = collect_sorted_tuples(models.learn_score_weights(spark, medium_dir))
    assert [row[0] for row in fits] == sorted(rows_by_model)
    for model, count, *fit in fits:
        rows = np.array(rows_by_model[model])
        weights, (squared_error,), *_ = np.linalg.lstsq(rows[:, :-1], rows[:, -1])
        assert count == len(rows) and fit == pytest.approx(
            [*weights, math.sqrt(squared_error / count)]
        )


def test_weights_are_null_for_rank_deficient_fits(spark, tables):
    points = [(1, 2, 3), (5, 1, 9), (7, 7, 2), (0, 4, 8), (9, 3, 3)]
    samples = {
        "exact": [(a, b, c, 4 + a + 2 * b) for a, b, c in points],
        "collinear": [(a, b, a + b, c) for a, b, c in points],
        "constant": [(50, b, c, a) for a, b, c in points],
        "few": [(a, b, c, 1) for a, b, c in points[:3]],
    }
    scores = [
        {"model_used": model, **dict(zip(SCORE_COLUMNS, row))}
        for model, rows in samples.items()
        for row in rows
    ]
    fits = {
        row[0]: row[2:]
        for row in collect_sorted_tuples(
            models.learn_score_weights(spark, tables(scores=scores))
        )
    }
    assert fits == {
        "exact": (4, 1, 2, 0, 0),
        **dict.fromkeys(["collinear", "constant", "few"], (None,) * 5),
    }


def test_review_sample_is_complete_deterministic_and_unbiased(spark, tables):
    scores = [
        {"id": n, "model_used": f"m{n % 40}", "score": n // 40} for n in range(40 * 500)
    ]
    scores += [
        {"id": -1, "tier": "A"},
        {"id": -2, "tier": "A", "rationale": "Scoring failed"},
    ]
    data_dir = tables(scores=scores)
    sample = collect_sorted_tuples(models.score_review_sample(spark, data_dir))
    assert sample[0] == ("", "A", 1, 1, -1, None, None)
    assert [row[1:4] for row in sample[1:]] == [
        ("", rank, 500) for rank in range(1, 51)
    ] * 40
    assert len({row[4] for row in sample}) == len(sample)
    assert all(
        330 < bin_count < 470
        for bin_count in Counter(row[5] // 100 for row in sample[1:]).values()
    )
    assert (
        collect_sorted_tuples(
            models.score_review_sample(spark, tables(scores=scores[::-1]))
        )
        == sample
    )
    assert (
        collect_sorted_tuples(models.score_review_sample(spark, data_dir, seed=1))
        != sample
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicted_scores_outperform_median_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    rows = collect_sorted_tuples(models.predict_lead_scores(spark, data_dir))
    leads = read_rows(data_dir, "leads")
    held_out_ids = [
        row["lead_id"]
        for row in leads
        if row["created_at"] and row["created_at"] >= TRAINING_END
    ]
    assert [row[0] for row in rows] == sorted(held_out_ids) and all(
        0 <= row[2] <= 100 for row in rows
    )
    actual, predicted = np.array([row[1:] for row in rows if row[1] is not None]).T
    assert (
        np.abs(actual - predicted).mean()
        < 0.85 * np.abs(actual - np.median(actual)).mean()
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.6), ("sf0.1", 0.66)])
def test_reply_model_exceeds_minimum_held_out_auc(spark, data_root, scale, least):
    _, replied, probabilities = zip(
        *collect_sorted_tuples(models.predict_replies(spark, str(data_root / scale)))
    )
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert roc_auc(replied, probabilities) > least


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sector_model_exceeds_minimum_held_out_accuracy(spark, data_root, scale):
    rows = collect_sorted_tuples(models.predict_sectors(spark, str(data_root / scale)))
    assert all(predicted for *_, predicted in rows)
    assert (
        np.mean([actual == predicted for _, actual, predicted in rows if actual]) > 0.8
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tables):
    rows = {name: read_rows(small_dir, name) for name in INPUT_TABLES}
    held_out_ids = {
        row["lead_id"]
        for row in rows["leads"]
        if (row["created_at"] or PAST) >= TRAINING_END
    }

    def write_modified_tables(table, predicate, **overrides):
        return tables(
            **{
                **rows,
                table: [
                    {**row, **overrides} if predicate(row) else row
                    for row in rows[table]
                ],
            }
        )

    for job, modified_dir in {
        models.predict_lead_scores: write_modified_tables(
            "scores", lambda row: row["lead_id"] in held_out_ids, score=3
        ),
        models.predict_sectors: write_modified_tables(
            "leads", lambda row: row["lead_id"] in held_out_ids, sector="other"
        ),
        models.predict_replies: write_modified_tables(
            "campaign_leads",
            lambda row: (row["sent_at"] or PAST) >= TRAINING_END,
            replied_at=at(),
            status="replied",
        ),
    }.items():
        original, modified = (
            list(zip(*collect_sorted_tuples(job(spark, data_dir))))
            for data_dir in (small_dir, modified_dir)
        )
        assert original[1] != modified[1] and original[2] == pytest.approx(modified[2])


@pytest.mark.parametrize("job", [models.predict_lead_scores, models.predict_replies])
def test_feature_dimension_grows_with_data_and_non_convergence_raises(
    spark, small_dir, medium_dir, caplog, monkeypatch, job
):
    with caplog.at_level(logging.INFO, predictions.__name__):
        job(spark, small_dir)
        job(spark, medium_dir)
    (small_num_features, _), (medium_num_features, _) = (
        record.args for record in caplog.records if record.name == predictions.__name__
    )
    assert small_num_features < medium_num_features
    monkeypatch.setattr(predictions, "HOPELESS_ITERATIONS", 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        job(spark, small_dir)


@pytest.fixture
def many_companies(monkeypatch):
    """Return a training lead and a held-out lead for each of 9,000 companies.

    Fails the test if a Spark ML estimator is fitted, since that would hold all weights in one process.
    """
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("all weights are held in one process")
    )
    return [
        lead(
            f"{cohort} {n:04}",
            company=f"Firm {n}",
            email=f"{cohort}@firm{n}.example",
            created_at=created_at,
        )
        for cohort, created_at in (("old", PAST), ("new", at()))
        for n in range(9000)
    ]


def test_high_cardinality_score_model_trains_without_collecting_weights(
    spark, tables, many_companies
):
    scores = [
        {"lead_id": row["lead_id"], "score": (20, 80)[n % 2]}
        for n, row in enumerate(many_companies)
    ]
    rows = collect_sorted_tuples(
        models.predict_lead_scores(
            spark, tables(leads=many_companies + many_companies[-1:], scores=scores)
        )
    )
    assert [row[:2] for row in rows] == [
        (f"new {n:04}", (20, 80)[n % 2]) for n in (*range(9000), 8999)
    ]
    # Each company and domain appears once in training, so regularization shrinks the 30-point deviation
    # from the mean to 2 / (2 + 10) of its size. A few predictions differ because of hash collisions.
    assert (
        np.mean(
            [
                abs(predicted - {20: 45, 80: 55}[actual]) < 0.05
                for _, actual, predicted in rows
            ]
        )
        > 0.9
    )


def test_high_cardinality_reply_model_trains_without_collecting_weights(
    spark, tables, many_companies
):
    members = [
        {
            "lead_id": row["lead_id"],
            "sent_at": row["created_at"],
            "replied_at": None if n % 4 else at(),
        }
        for n, row in enumerate(many_companies)
    ]
    data_dir = tables(leads=many_companies, campaign_leads=members)
    ids, replied, probabilities = zip(
        *collect_sorted_tuples(models.predict_replies(spark, data_dir))
    )
    assert (
        ids == tuple(range(9001, 18001))
        and replied == (True, False, False, False) * 2250
    )
    assert (
        np.mean(probabilities) == pytest.approx(0.25, abs=1e-4)
        and roc_auc(replied, probabilities) > 0.99
    )


@pytest.mark.parametrize(
    ("job", "span"), [(models.predict_lead_scores, 100), (models.predict_replies, 1)]
)
def test_sharded_model_predictions_match_spark_ml(
    spark, medium_dir, monkeypatch, job, span
):
    *expected_columns, expected = zip(*collect_sorted_tuples(job(spark, medium_dir)))
    monkeypatch.setattr(predictions, "BROADCAST_SLOTS", 0)
    *columns, predicted = zip(*collect_sorted_tuples(job(spark, medium_dir)))
    assert columns == expected_columns and predicted == pytest.approx(
        expected, abs=span / 1000
    )


def test_predictions_without_training_data(spark, tables):
    data_dir = tables(
        leads=[lead("a", created_at=at())],
        campaign_leads=[{"lead_id": "a", "sent_at": at()}],
        enrichments=[{"lead_id": "a", "company_desc": "?"}],
    )
    assert collect_sorted_tuples(models.predict_lead_scores(spark, data_dir)) == [
        ("a", None, 50.0)
    ]
    assert collect_sorted_tuples(models.predict_replies(spark, data_dir)) == [
        (1, False, 0.5)
    ]
    assert collect_sorted_tuples(models.predict_sectors(spark, data_dir)) == [
        ("a", None, None)
    ]
    assert models.lookalike_companies(spark, tables()).isEmpty()


def test_predictions_with_single_training_example(spark, tables):
    data_dir = tables(
        leads=[
            lead("old", created_at=PAST, sector=" Retail"),
            lead("new", created_at=at()),
        ],
        scores=[{"lead_id": "old", "score": 250}],
        enrichments=[
            {"lead_id": key, "company_desc": f"{key} shops"} for key in ("old", "new")
        ],
    )
    assert collect_sorted_tuples(models.predict_lead_scores(spark, data_dir)) == [
        ("new", None, 100.0)
    ]
    assert collect_sorted_tuples(models.predict_sectors(spark, data_dir)) == [
        ("new", None, "retail")
    ]


def test_lookalikes_match_dense_cosine_similarity(spark, tables):
    rng = random.Random(6)
    topics = [
        ["ovens", "flour", "bread", "yeast"],
        ["trucks", "depots", "fuel", "routes"],
    ]
    words = [
        {"we", *rng.sample(topics[n % 2], 2), f"town{rng.randrange(9)}"}
        for n in range(60)
    ]
    replied = np.array([n % 6 == 0 for n in range(60)])
    data_dir = tables(
        leads=[
            lead(f"{n}{suffix}", company=f"Firm {n:02}{suffix}")
            for n in range(60)
            for suffix in ("", " ")
        ],
        enrichments=[
            {
                "lead_id": str(n),
                "company_desc": ", ".join(words[n]).title(),
                "tech_stack": f'["T{n % 2}"]',
            }
            for n in range(60)
        ],
        campaign_leads=[
            {"lead_id": f"{n} ", "replied_at": at()} for n in np.flatnonzero(replied)
        ],
    )
    terms = [tokens | {f"tool:t{n % 2}"} for n, tokens in enumerate(words)]
    term_matrix = np.array(
        [
            [term in company_terms for term in sorted(set().union(*terms))]
            for company_terms in terms
        ]
    )
    vectors = term_matrix * np.log(61 / term_matrix.sum(0))
    standard_error = vectors.std(0) * math.sqrt(
        1 / replied.sum() + 1 / (~replied).sum()
    )
    profile = np.maximum(
        vectors[replied].mean(0) - vectors[~replied].mean(0) - standard_error, 0
    )
    similarities = (
        vectors @ profile / np.linalg.norm(vectors, axis=1) / np.linalg.norm(profile)
    )

    ranking = models.lookalike_companies(spark, data_dir).collect()
    expected = {f"firm {n:02}": similarities[n] for n in np.flatnonzero(~replied)}
    assert {row.account: row.similarity for row in ranking} == pytest.approx(
        expected, abs=1e-6
    )
    assert all(
        int(row.account[-2:]) % 2 == 0 and row.lead_count == 2 for row in ranking[:20]
    )
