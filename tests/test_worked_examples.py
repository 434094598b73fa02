"""Test reports and checks on small synthetic datasets with nulls, ties and duplicates. Expected rows are hand-computed."""

from decimal import Decimal

import pytest

from leadflow.plans import (
    campaigns,
    crm,
    maintenance,
    models,
    providers,
    qualification,
    reports,
    stages,
)
from tests.support import (
    START,
    at,
    lead,
    make_reply,
    make_research_body,
    make_score_body,
    submission,
    collect_sorted_tuples,
    make_verification_body,
    write,
)

DAY = START.date()
NEXT_DAY = at(days=1).date()
LONG_AGO = at(days=-200)


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture
def stored(tables):
    """Leads a and b share an email and company. c is undeliverable, d low-tier, e unscored, and f has an invalid email."""
    return tables(
        leads=rows(
            "lead_id full_name email company sector source first_name phone",
            (
                "a",
                "A",
                " X@One.example",
                "Acme ",
                "Retail",
                "web",
                " Ann ",
                "06 39 98 12 34",
            ),
            ("b", "B", "x@one.example", "acme", "Retail", "web", " ", "n/a"),
            ("c", "C", "c@@two.example", "Other", "Retail", None),
            ("d", "D", "d@one.example", " ", None, ""),
            ("e", "E", "e@", "Unscored", "", "web"),
            ("f", "F", "nowhere", None, "Retail", "web", " Ann "),
        ),
        scores=rows(
            "lead_id score tier scored_at model_used rationale",
            ("a", 90, "A", LONG_AGO, "m1"),
            ("a", 60, "B", START, "m1"),
            ("a", 80, "A", START, "m2"),
            ("b", 80, "A", START, None),
            ("c", None, "B", None, "m1"),
            ("d", 0, "C", START, "m1", "Scoring failed"),
            ("f", 55, "B", LONG_AGO, "m1"),
            ("unknown", 99, "A", START, "m1"),
            (None, 99, "A", START, "m1"),
        ),
        validations=rows(
            "lead_id deliverable is_catch_all mx_found validated_at",
            ("a", True, True, True, None),
            ("a", True, None, False, START),
            ("b", True, True, True, START),
            ("c", None, False, None, START),
            ("f", True, False, True, LONG_AGO),
            ("f", False, False, True, LONG_AGO),
        ),
        enrichments=rows(
            "lead_id company_desc employee_count enriched_at",
            ("a", "Old", 5, LONG_AGO),
            ("a", "", None, START),
            ("b", "New", 9, START),
        ),
        campaigns=rows(
            "campaign_id segment status",
            ("p", "Retail", "active"),
            ("q", "Retail", "paused"),
            ("r", "", "active"),
        ),
        campaign_leads=rows(
            "campaign_id lead_id status sent_at replied_at",
            ("p", "a", "replied", START, at(days=1)),
            ("q", "a", "bounced", at(days=-1)),
            ("q", "b", "unsubscribed", at(days=-1), START),
            ("lost", "c", "bounced"),
            (None, "unknown", "bounced", START),
            (None, "unknown"),
        ),
        pending_writes=[
            *[write("insert", "leads", write_id=1, lead_id="a")] * 2,
            write("insert", "leads", write_id=2),
            write("insert", "leads", write_id=3),
            write("insert", "campaigns", write_id=4, campaign_id="new"),
            write("insert", "campaigns", write_id=5, campaign_id="new"),
            write("insert", "campaign_leads", write_id=6, campaign_id="p", lead_id="a"),
            write(
                "insert", "campaign_leads", write_id=7, campaign_id="new", lead_id="A"
            ),
            write("update", "leads", write_id=8, lead_id="unknown"),
        ],
    )


def test_detects_duplicate_keys(spark, stored):
    expected = [
        ("campaign_leads", "p/a", 1, 1),
        ("campaigns", "new", 0, 2),
        ("leads", "a", 1, 1),
    ]
    assert collect_sorted_tuples(maintenance.check_unique(spark, stored)) == expected


def test_detects_foreign_key_violations(spark, stored):
    assert collect_sorted_tuples(maintenance.check_references(spark, stored)) == [
        ("pending", "campaign_leads", 7, "lead_id", "A"),
        ("stored", "campaign_leads", 4, "campaign_id", "lost"),
        ("stored", "campaign_leads", 5, "lead_id", "unknown"),
        ("stored", "campaign_leads", 6, "lead_id", "unknown"),
        ("stored", "scores", 8, "lead_id", "unknown"),
    ]


def test_only_missing_keys_are_assigned(spark, stored, tables):
    supplied, first_generated, second_generated, *duplicates = collect_sorted_tuples(
        maintenance.assign_keys(spark, stored)
    )
    assert [supplied, *duplicates] == [
        (1, "leads", "a", False),
        *((write_id, "campaigns", "new", False) for write_id in (4, 5)),
    ]
    assert (
        first_generated[3]
        and second_generated[3]
        and first_generated[2] != second_generated[2]
    )
    assert list(map(len, second_generated[2].split("-"))) == [8, 4, 4, 4, 12]
    single_write_data = tables(pending_writes=[write("insert", "leads", write_id=3)])
    assert collect_sorted_tuples(maintenance.assign_keys(spark, single_write_data)) == [
        second_generated
    ]


def test_rejects_catch_all_invalid_and_unvalidated_emails(spark, stored):
    reasons = {
        "a": None,
        "b": "catch_all",
        "c": "email_invalid",
        "d": "not_validated",
        "e": "not_validated",
        "f": None,
    }
    assert collect_sorted_tuples(qualification.reject_catch_all(spark, stored)) == [
        (lead_id, not reason, reason) for lead_id, reason in reasons.items()
    ]


def test_export_exclusion_reasons(spark, stored, tables):
    assert collect_sorted_tuples(crm.export_exclusions(spark, stored)) == [
        ("a", "exported", "a"),
        ("b", "duplicate", "a"),
        ("c", "undeliverable", None),
        ("d", "low_tier", None),
        ("e", "unscored", None),
        ("f", "bad_email", None),
    ]
    unvalidated_data = tables(leads=[lead("a")], scores=[{"lead_id": "a", "tier": "A"}])
    assert collect_sorted_tuples(crm.export_exclusions(spark, unvalidated_data)) == [
        ("a", "unvalidated", None)
    ]


def test_suppression_list_includes_bounced_and_unsubscribed_emails(spark, stored):
    expected = [("c@@two.example", 1, 0, False), ("x@one.example", 1, 1, True)]
    assert collect_sorted_tuples(crm.crm_suppression_list(spark, stored)) == expected


def test_enrolls_qualified_leads_by_sector(spark, stored):
    assert collect_sorted_tuples(campaigns.enroll_qualified_leads(spark, stored)) == [
        ("p", lead_id, 1, "pending") for lead_id in "bf"
    ]


def test_reply_rates_use_score_as_of_send_time(spark, stored):
    expected = [("", "", 1, 1, 1.0), ("m1", "A", 2, 0, 0.0), ("m2", "A", 1, 1, 1.0)]
    assert (
        collect_sorted_tuples(campaigns.reply_rate_by_tier(spark, stored)) == expected
    )


def test_segment_stats_include_subtotals(spark, stored):
    assert collect_sorted_tuples(reports.stats_by_segment(spark, stored)) == [
        ("all", "*", "*", 8, 6, 3, 3, Decimal("60.8")),
        ("sector", "", "*", 2, 2, 0, 0, Decimal("0.0")),
        ("sector", "Retail", "*", 6, 4, 3, 3, Decimal("73.0")),
        ("sector_source", "", "", 1, 1, 0, 0, Decimal("0.0")),
        ("sector_source", "", "web", 1, 1, 0, 0, None),
        ("sector_source", "Retail", "", 1, 1, 0, 1, None),
        ("sector_source", "Retail", "web", 5, 3, 3, 2, Decimal("73.0")),
        ("source", "*", "", 2, 2, 0, 1, Decimal("0.0")),
        ("source", "*", "web", 6, 4, 3, 2, Decimal("73.0")),
    ]


def test_field_completeness(spark, stored):
    completeness_df = reports.lead_field_completeness(spark, stored)
    assert completeness_df.count() == 14
    assert collect_sorted_tuples(
        completeness_df.filter("field IN ('first_name', 'company')")
    ) == [
        ("", "company", 2, 0, 1, 2, 5),
        ("", "first_name", 2, 2, 0, 0, None),
        ("web", "company", 4, 1, 0, 3, 8),
        ("web", "first_name", 4, 1, 1, 2, 5),
    ]


def test_top_leads_use_latest_records_and_break_ties_by_lead_id(spark, stored):
    top_leads = collect_sorted_tuples(reports.top_leads_per_sector(spark, stored))
    assert top_leads == [
        ("Retail", 1, "a", "A", "Acme ", 80, "A", None),
        ("Retail", 2, "b", "B", "acme", 80, "A", None),
    ]


def test_profiles_do_not_forward_fill_nulls(spark, stored):
    assert collect_sorted_tuples(
        reports.current_lead_profiles(spark, stored).drop("email", "company")
    ) == [
        ("a", 80, "A", START, True, None, "", None, 3, 2),
        ("b", 80, "A", START, True, True, "New", 9, 1, 1),
        ("c", None, "B", None, None, False, None, None, 1, 1),
        ("d", 0, "C", START, None, None, None, None, 1, 0),
        ("e", None, None, None, None, None, None, None, 0, 0),
        ("f", 55, "B", LONG_AGO, False, False, None, None, 1, 0),
    ]


def test_refresh_queue_lists_failed_stale_and_missing_stages(spark, stored):
    queue_df = reports.refresh_queue(spark, stored)
    assert collect_sorted_tuples(queue_df.filter("cause <> 'missing'")) == [
        ("a", "enrich", "failed", START),
        ("c", "score", "failed", None),
        ("c", "verify", "failed", START),
        ("d", "score", "failed", START),
        ("f", "score", "stale", LONG_AGO),
        ("f", "verify", "stale", LONG_AGO),
    ]
    expected_missing = [
        *((lead_id, "enrich") for lead_id in "cdef"),
        ("d", "verify"),
        ("e", "verify"),
        ("e", "score"),
    ]
    assert collect_sorted_tuples(
        queue_df.filter("cause = 'missing'"), "lead_id", "stage"
    ) == sorted(expected_missing)


def test_account_rollup(spark, stored):
    assert collect_sorted_tuples(reports.account_rollup(spark, stored)) == [
        ("acme", 2, 1, 2, 80.0, "a", 2),
        ("other", 1, 1, 0, None, None, 0),
        ("unscored", 1, 1, 0, None, None, 0),
    ]


def test_domain_deliverability(spark, stored):
    expected = [
        ("one.example", 3, 2, 2, 1, 1, 2, 1),
        ("two.example", 1, 1, 0, 0, 0, 0, 1),
    ]
    assert (
        collect_sorted_tuples(reports.domain_deliverability(spark, stored)) == expected
    )


def test_tier_transitions_break_ties_by_id(spark, stored):
    expected = [
        ("m1", "m1", "A", "B", 1, -30.0, 30.0),
        ("m1", "m2", "B", "A", 1, 20.0, 20.0),
    ]
    assert collect_sorted_tuples(models.tier_transitions(spark, stored)) == expected


def test_lead_reports_have_one_row_per_score_and_validation(spark, stored):
    lead_a_rows = [("a", score, True) for score in (60, 60, 80, 80, 90, 90)]
    other_rows = [
        ("b", 80, True),
        ("c", None, None),
        ("d", 0, None),
        ("e", None, None),
        ("f", 55, False),
        ("f", 55, True),
    ]
    assert (
        collect_sorted_tuples(
            reports.leads_scored(spark, stored), "lead_id", "score", "deliverable"
        )
        == lead_a_rows + other_rows
    )
    qualified_rows = [row[:2] for row in lead_a_rows + other_rows if row[2]]
    assert (
        collect_sorted_tuples(
            reports.qualified_leads(spark, stored), "lead_id", "score"
        )
        == qualified_rows
    )


def test_export_stages_filter_and_normalize_contacts(spark, stored):
    assert collect_sorted_tuples(stages.filter_deliverable(spark, stored), "id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    contacts = [
        ("a", "x@one.example", "Ann", ""),
        ("b", "x@one.example", "", ""),
        ("f", "nowhere", "Ann", ""),
    ]
    assert collect_sorted_tuples(stages.contact_columns(spark, stored)) == contacts
    assert (
        collect_sorted_tuples(stages.filter_contact_emails(spark, stored))
        == contacts[:2]
    )
    assert collect_sorted_tuples(stages.any_valid_phone(spark, stored)) == [(True,)]
    phones = [
        row[4:] for row in collect_sorted_tuples(stages.phone_channels(spark, stored))
    ]
    assert phones == [("33639981234",) * 3, ("",) * 3, ("",) * 3]


def test_phone_columns_are_null_when_no_qualified_lead_has_valid_phone(spark, tables):
    data = tables(
        leads=[lead("a", phone="12345"), lead("unscored", phone="0639981234")],
        scores=[{"lead_id": "a", "tier": "A"}],
        validations=[{"lead_id": "a", "deliverable": True}],
    )
    assert collect_sorted_tuples(stages.any_valid_phone(spark, data)) == [(False,)]
    assert collect_sorted_tuples(stages.phone_channels(spark, data)) == [
        ("a", None, "", "", None, None, None)
    ]


def test_qualification_funnel_counts_by_day_and_source(spark, tables):
    submissions = [
        submission(1),
        submission(1),
        submission(2),
        submission(3),
        submission(4),
        submission(5, email="broken"),
    ]
    score_bodies = {
        1: make_score_body(),
        2: make_score_body(score=60, tier="B"),
        3: make_score_body(score=101),
    }
    data = tables(
        submissions=[
            *submissions,
            submission(6, email="new@x.example", source=None),
            submission(7, at(days=1), source="ad"),
        ],
        verify_replies=[make_reply(make_verification_body(), email="ada@acme.example")],
        score_replies=[
            make_reply(body, ingest_id=ingest_id)
            for ingest_id, body in score_bodies.items()
        ],
    )
    assert collect_sorted_tuples(qualification.qualification_funnel(spark, data)) == [
        (DAY, "", 2, 1, 1, 0, 0, 0, 0, 0),
        (DAY, "webhook", 4, 0, 0, 1, 3, 1, 1, 1),
        (NEXT_DAY, "ad", 1, 0, 0, 0, 1, 1, 0, 0),
    ]


def test_provider_health_counts_superseded_replies_and_validates_bodies_regardless_of_status(
    spark, tables
):
    data = tables(
        verify_replies=[
            make_reply(
                make_verification_body(), email="a", http_status=500, latency_ms=10
            ),
            make_reply("<html>", email="a", http_status=200, latency_ms=15),
            make_reply(None, email="a"),
        ],
        enrich_replies=[
            make_reply(make_research_body(None), company="Acme", http_status=200)
        ],
        score_replies=[
            make_reply(
                make_score_body(),
                at(days=1),
                ingest_id=1,
                http_status=200,
                latency_ms=7,
            )
        ],
    )
    assert collect_sorted_tuples(providers.provider_health(spark, data)) == [
        ("enrich", DAY, 1, 0, 0, 1, None),
        ("score", NEXT_DAY, 1, 0, 0, 0, 7.0),
        ("verify", DAY, 3, 1, 1, 2, 12.5),
    ]
