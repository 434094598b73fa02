"""Tests for campaign jobs, using synthetic members."""

from datetime import datetime

import pytest

from leadflow.plans import campaigns
from leadflow.sources.warehouse import Warehouse
from tests.support import (
    at,
    collect_dicts,
    lead,
    read_rows,
    stopping_before_commit,
    collect_sorted_tuples,
    write,
)


def make_campaign(campaign_id, **columns):
    defaults = {"status": "active", "touch_count": 3, "interval_days": 7}
    return {"campaign_id": campaign_id, "name": "n", **defaults, **columns}


def make_member(lead_id, campaign_id="c", **columns):
    return {
        "campaign_id": campaign_id,
        "lead_id": lead_id,
        "status": "pending",
        "touch_number": 1,
        **columns,
    }


@pytest.mark.parametrize(
    "job", [campaigns.enroll_leads, campaigns.enroll_qualified_leads]
)
def test_enrollment_preserves_existing_members_and_is_idempotent(
    spark, small_dir, out, job
):
    added_count = job(spark, small_dir, out).count()
    assert added_count > 0 and job(spark, small_dir, out).isEmpty()
    before = read_rows(small_dir, "campaign_leads")
    after = collect_dicts(Warehouse(spark, out).read("campaign_leads"))
    assert len(after) == len({row["id"] for row in after}) == len(before) + added_count
    assert all(row in after for row in before)


def test_invalid_enrollment_requests_are_quarantined(spark, tables, out):
    enrollments = [("c", "a"), ("c", "a"), ("c", "held"), ("c", "ghost"), (None, "a")]
    data_dir = tables(
        pending_writes=[
            write(
                "insert",
                "campaign_leads",
                None,
                at(hours=-hours),
                campaign_id=campaign_id,
                lead_id=lead_id,
            )
            for hours, (campaign_id, lead_id) in enumerate(enrollments)
        ],
        campaigns=[make_campaign("c", status="draft")],
        leads=[lead("a"), lead("held")],
        campaign_leads=[make_member("held", status="bounced")],
    )
    assert collect_sorted_tuples(campaigns.enroll_leads(spark, data_dir, out)) == [
        ("c", "a", 1, "pending", at(hours=-1))
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, out).read("refused_enrollments"), "lead_id", "reason"
    ) == [
        ("a", "null or unknown campaign_id"),
        ("ghost", "null or unknown lead_id"),
    ]


def test_schedules_all_remaining_touches(spark, tables):
    data_dir = tables(
        campaigns=[
            make_campaign("c", interval_days=70),
            make_campaign("open", interval_days=None, touch_count=1),
        ],
        campaign_leads=[
            *(make_member("a", touch_number=n) for n in (2, 4, None)),
            make_member(None, "open", touch_number=0),
        ],
    )
    assert collect_sorted_tuples(
        campaigns.campaign_touches(spark, data_dir), "member_id", "touch", "due_at"
    ) == [
        (1, 2, datetime(2026, 3, 16, 9)),
        (1, 3, datetime(2026, 5, 25, 9)),
        (4, 0, None),
        (4, 1, None),
    ]


def test_send_list_respects_intervals_and_opt_outs(spark, tables):
    emails = {
        "rested": "r@h",
        "twin": " R@h",
        "early": "e@h",
        "quiet": "q@h",
        "quit": "Q@h",
        "done": "d@h",
    }
    data_dir = tables(
        campaigns=[make_campaign("c")],
        leads=[lead(lead_id, email=email) for lead_id, email in emails.items()],
        campaign_leads=[
            make_member("rested", status="sent", sent_at=at(days=-7), touch_number=3),
            make_member("twin"),
            make_member("early", status="sent", sent_at=at(days=-7, microseconds=1)),
            make_member("quiet"),
            make_member("quit", "another campaign", status="unsubscribed"),
            make_member("done", touch_number=4),
        ],
        scores=[
            {"lead_id": "rested", "personalization_hook": "new", "scored_at": at()},
            {"lead_id": "rested"},
        ],
    )
    assert collect_sorted_tuples(
        campaigns.campaign_send_list(spark, data_dir, now=at())
    ) == [("c", "r@h", "rested", 3, "new")]


def test_performance_metrics_count_only_sent_emails(spark, tables):
    rows = [
        make_member("a", sent_at=at(), replied_at=at(hours=hours))
        for hours in (-1, 0, 1, 2, 50)
    ]
    rows += [
        make_member("b", status="bounced", replied_at=at()),
        *[make_member("b", status="bounced", sent_at=at())] * 5,
    ]
    data_dir = tables(
        campaigns=[make_campaign("c"), make_campaign("empty")], campaign_leads=rows
    )
    assert collect_sorted_tuples(campaigns.campaign_performance(spark, data_dir)) == [
        ("c", "n", 11, 10, 5, 5, 0.5, 0.5, 1.5),
        ("empty", "n", 0, 0, 0, 0, None, None, None),
    ]


def test_sending_advances_all_memberships_with_same_email(spark, tables, out):
    members = [
        ("a", 1, "pending"),
        ("twin", 2, "sent"),
        ("gone", 1, "pending"),
        ("gone", 1, "bounced"),
    ]
    data_dir = tables(
        campaigns=[
            {
                "campaign_id": "c",
                "status": "active",
                "touch_count": 2,
                "interval_days": 0,
            }
        ],
        leads=[
            lead("a", email="a@h"),
            lead("twin", email=" A@h"),
            lead("gone", email="gone@h"),
        ],
        campaign_leads=[
            {
                "campaign_id": "c",
                "lead_id": lead_id,
                "touch_number": touch,
                "status": status,
                "bounce_reason": "kept",
            }
            for lead_id, touch, status in [*members, (None, 1, "sent")]
        ],
    )
    with stopping_before_commit(2):
        campaigns.advance_campaigns(spark, data_dir, out)
    for _ in range(2):
        result = campaigns.advance_campaigns(spark, data_dir, out)
    assert collect_sorted_tuples(result.drop("campaign_id", "lead_id")) == [
        (1, 3, "completed", datetime(2026, 1, 8), 2),
        (2, 3, "completed", datetime(2026, 1, 1), 0),
        (3, 1, "pending", None, 0),
        (4, 1, "bounced", None, 0),
        (5, 1, "sent", None, 0),
    ]
    warehouse = Warehouse(spark, out)
    assert warehouse.last_run == 3 and set(
        collect_sorted_tuples(warehouse.read("campaign_leads"), "bounce_reason")
    ) == {("kept",)}
