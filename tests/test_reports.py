"""Tests for reporting jobs, using synthetic leads."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadflow.functions.scoring import mean_to_one_decimal
from leadflow.plans import reports, stages
from tests.support import at, lead, read_rows, collect_sorted_tuples


def test_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    expected = {
        (201, 4): "50.3",
        (-201, 4): "-50.3",
        (500_499_999_999, 10**10): "50.0",
        (2**31 - 1, 1): "2147483647.0",
    }
    means = [
        mean_to_one_decimal(F.lit(total), F.lit(count))
        for total, count in [*expected, (0, 0)]
    ]
    assert list(spark.range(1).select(means).first()) == [
        *map(Decimal, expected.values()),
        None,
    ]


def test_totals_count_a_lead_once_per_score(spark, tables):
    scores = [
        ("a", 90, "A"),
        ("a", None, "A"),
        ("b", 0, "a"),
        ("ghost", 100, "B"),
        (None, 100, "B"),
    ]
    data_dir = tables(
        leads=list(map(lead, "abc")),
        scores=[dict(zip(("lead_id", "score", "tier"), row)) for row in scores],
    )
    assert collect_sorted_tuples(reports.lead_stats(spark, data_dir)) == [
        (4, 2, 0, Decimal("45.0"))
    ]


@pytest.mark.parametrize(
    ("job", "null_as"),
    [
        (reports.qualified_leads, 1000),
        (stages.order_for_export, 1000),
        (reports.leads_scored, -1),
        (stages.order_by_score, -1),
    ],
)
def test_sorts_by_score_descending_with_expected_null_ordering(
    spark, medium_dir, job, null_as
):
    scores = [
        null_as if row.score is None else row.score
        for row in job(spark, medium_dir).collect()
    ]
    assert null_as in scores and scores == sorted(scores, reverse=True)


def test_leads_scored_registers_view(spark, small_dir):
    assert collect_sorted_tuples(
        reports.leads_scored(spark, small_dir)
    ) == collect_sorted_tuples(spark.sql("SELECT * FROM v_leads_scored"))


def test_daily_trend_includes_days_without_leads(spark, tables):
    leads = [
        lead("a", created_at=at()),
        lead("b", created_at=at(days=8, hours=23)),
        lead("undated"),
    ]
    trend = collect_sorted_tuples(
        reports.daily_lead_trend(
            spark, tables(leads=leads, scores=[{"lead_id": "b", "tier": "B"}] * 2)
        )
    )
    assert [row[3] for row in trend] == [1] * 7 + [0, 1]
    assert trend[-1] == (date(2025, 12, 9), 1, 1, 1, 2)


def test_threshold_sweep_handles_out_of_range_scores(spark, tables):
    validations = [
        ("low", -1, None),
        ("zero", 0, None),
        ("edge", 69, True),
        ("high", 250, False),
        ("none", None, False),
    ]
    data_dir = tables(
        leads=[lead(row[0]) for row in validations],
        validations=[
            dict(zip(("lead_id", "hunter_score", "is_catch_all"), row))
            for row in validations
        ],
    )
    pass_counts = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(reports.gate_threshold_sweep(spark, data_dir))
    }
    assert len(pass_counts) == 42
    assert [
        pass_counts[key]
        for key in [(0, False), (0, True), (65, False), (70, False), (100, True)]
    ] == [3, 2, 2, 1, 1]


def test_tech_stack_counts_only_strings_in_valid_json_arrays(spark, tables):
    stacks = ['[" CRM ", "crm", "", 5, null, ["db"]]', '["db"] x', '"db"', "['db']"]
    data_dir = tables(
        leads=[lead(str(index), company=" ") for index in range(4)],
        enrichments=[
            {"lead_id": str(index), "tech_stack": stack}
            for index, stack in enumerate(stacks)
        ],
    )
    assert collect_sorted_tuples(reports.tech_stack_tiers(spark, data_dir)) == [
        ("crm", 1, 0, 0)
    ]


def test_audience_estimates_are_close_to_exact_counts(spark, large_dir):
    emails_by_group = defaultdict(list)
    for row in read_rows(large_dir, "leads"):
        sector = row["sector"] or ""
        month = str(row["created_at"] or "")[:7]
        if "@" in (row["email"] or ""):
            keys = [
                ("sector_month", sector, month),
                ("sector", sector, "*"),
                ("month", "*", month),
                ("all", "*", "*"),
            ]
            for key in keys:
                emails_by_group[key].append(row["email"].strip().lower())
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(reports.approx_audience_size(spark, large_dir))
    }
    assert estimates.keys() == emails_by_group.keys()
    for key, (lead_count, contact_count) in estimates.items():
        assert lead_count == len(emails_by_group[key])
        assert contact_count == pytest.approx(
            len(set(emails_by_group[key])), rel=0.03, abs=1
        )


def test_audience_size_is_zero_for_empty_input(spark, tables):
    assert collect_sorted_tuples(reports.approx_audience_size(spark, tables())) == [
        ("all", "*", "*", 0, 0)
    ]
