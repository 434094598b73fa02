"""Tests for validating and applying pending inserts, updates and deletes. Many synthetic rows are deliberately invalid."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from leadflow.plans import crm, maintenance
from leadflow.schema import LEAD_DETAIL_TABLES, STORED_TABLES
from leadflow.sources.warehouse import Warehouse
from tests.support import (
    at,
    collect_dicts,
    lead,
    read_rows,
    make_reply,
    make_research_body,
    stopping_before_commit,
    collect_sorted_tuples,
    make_verification_body,
    write,
)


def test_validation_rules_at_boundary_values(spark, tables):
    cases = [
        (
            "leads",
            '{"full_name": "%s", "id": "x", "other": 1, "raw_data": 5, "phone": null}'
            % ("😀" * 255),
            None,
        ),
        ("leads", '{"full_name": "%s"}' % ("n" * 256), ("full_name", "too_long")),
        ("leads", '{"full_name": null}', ("full_name", "not_null")),
        ("leads", '{"full_name": 5}', ("full_name", "wrong_type")),
        ("campaigns", '{"Name": "x"}', ("name", "not_null")),
        ("campaigns", '{"name": "x"} trailing', ("body", "not_object")),
        ("scores", None, ("body", "not_object")),
        (
            "scores",
            '{"score": 100, "tier": "C", "fit_score": -2147483648, "intent_score": -0}',
            None,
        ),
        ("scores", '{"score": 101}', ("score", "out_of_range")),
        ("scores", '{"score": 50.0}', ("score", "wrong_type")),
        ("scores", '{"score": 5e1}', ("score", "wrong_type")),
        ("scores", '{"score": "50"}', ("score", "wrong_type")),
        ("scores", '{"fit_score": 2147483648}', ("fit_score", "out_of_range")),
        ("scores", '{"fit_score": %s}' % ("9" * 50), ("fit_score", "out_of_range")),
        ("scores", '{"tier": "AB"}', ("tier", "bad_tier")),
        ("scores", '{"tier": 1}', ("tier", "wrong_type")),
        ("scores", '{"scored_at": "2024-02-29 23:59:59"}', None),
        ("scores", '{"scored_at": "2025-02-29 00:00:00"}', ("scored_at", "wrong_type")),
        ("scores", '{"scored_at": "2025-01-01 24:00:00"}', ("scored_at", "wrong_type")),
        ("scores", '{"scored_at": "2025-01-01 23:59:60"}', ("scored_at", "wrong_type")),
        ("scores", '{"scored_at": "2025-01-01T00:00:00"}', ("scored_at", "wrong_type")),
        ("scores", '{"scored_at": "2025-01-01"}', ("scored_at", "wrong_type")),
        ("validations", '{"mbv_score": -99.994999, "deliverable": true}', None),
        ("validations", '{"mbv_score": 99.995}', ("mbv_score", "out_of_range")),
        ("validations", '{"mbv_score": 1e999}', ("mbv_score", "out_of_range")),
        ("validations", '{"mbv_score": "1"}', ("mbv_score", "wrong_type")),
        ("validations", '{"mx_found": "true"}', ("mx_found", "wrong_type")),
        ("no such table", "broken", None),
    ]
    data_dir = tables(
        pending_writes=[write("insert", table, body) for table, body, _ in cases]
    )
    expected = [
        (write_id, table, *violation)
        for write_id, (table, _, violation) in enumerate(cases, 1)
        if violation
    ]
    assert collect_sorted_tuples(maintenance.check_rows(spark, data_dir)) == expected


def test_defaults_fill_omitted_keys_only(spark, tables):
    bodies = [
        "{}",
        '{"status": null, "touch_count": 2.0, "interval_days": -5, "created_at": false}',
        "[]",
    ]
    data_dir = tables(
        pending_writes=[write("insert", "campaigns", body) for body in bodies]
    )
    assert collect_sorted_tuples(
        maintenance.conform_table(spark, data_dir).drop("table_name")
    ) == [
        (1, "created_at", "2026-01-01 00:00:00", True),
        (1, "interval_days", "7", True),
        (1, "status", "draft", True),
        (1, "touch_count", "3", True),
        (2, "created_at", "false", False),
        (2, "interval_days", "-5", False),
        (2, "status", None, False),
        (2, "touch_count", None, False),
    ]


def test_load_reports_outcomes_and_writes_typed_rows(spark, tables, out):
    duplicate_key_body = '{"mbv_score": "loses", "mbv_score": 1.005, "mx_found": null}'
    name_fields = {"full_name": "New", "name": "New"}
    cases = [
        (write("insert", "validations", duplicate_key_body, lead_id="later"), "loaded"),
        (write("insert", "leads", {}, lead_id="later"), "invalid"),
        (
            write(
                "insert",
                "leads",
                {**name_fields, "raw_data": {"a": [1]}, "created_at": None},
                lead_id="later",
            ),
            "loaded",
        ),
        (write("insert", "leads", name_fields, lead_id="later"), "duplicate"),
        (write("insert", "leads", name_fields, lead_id="old"), "duplicate"),
        (write("insert", "leads", name_fields, campaign_id="ignored"), "loaded"),
        (write("insert", "leads", {}, lead_id="refused"), "invalid"),
        (write("insert", "scores", {}, lead_id="refused"), "orphan"),
        (write("insert", "scores", {}, campaign_id="ignored"), "loaded"),
        (
            write(
                "insert", "campaigns", name_fields, campaign_id="c", lead_id="ignored"
            ),
            "loaded",
        ),
        (
            write("insert", "campaign_leads", {}, campaign_id="c", lead_id="old"),
            "loaded",
        ),
        (
            write("insert", "campaign_leads", {}, campaign_id="c", lead_id="old"),
            "duplicate",
        ),
        (
            write("insert", "campaign_leads", {}, campaign_id="gone", lead_id="old"),
            "orphan",
        ),
        (write("insert", "campaign_leads", {}, campaign_id="c"), "loaded"),
        (write("insert", "campaign_leads", {}, campaign_id="c"), "loaded"),
    ]
    data_dir = tables(
        pending_writes=[row for row, _ in cases],
        leads=[lead("old")],
        campaign_leads=[{"campaign_id": "gone", "lead_id": "old"}],
    )
    outcomes = maintenance.load_pending_rows(spark, data_dir, out, load_time=at())
    assert [row[-1] for row in collect_sorted_tuples(outcomes)] == [
        outcome for _, outcome in cases
    ]

    warehouse = Warehouse(spark, out)
    (loaded_lead,) = collect_dicts(warehouse.read("leads").filter("lead_id = 'later'"))
    assert (
        json.loads(loaded_lead["raw_data"]),
        loaded_lead["created_at"],
        loaded_lead["updated_at"],
    ) == ({"a": [1]}, None, at())
    assert warehouse.read("leads").select("lead_id").dropna().distinct().count() == 3
    validations = warehouse.read("validations")
    assert collect_sorted_tuples(
        validations, "mbv_score", "mx_found", "deliverable"
    ) == [(Decimal("1.01"), None, False)]
    assert collect_sorted_tuples(
        warehouse.read("campaigns"), "status", "touch_count", "interval_days"
    ) == [("draft", 3, 7)]
    rejected_inserts = warehouse.read("refused_inserts")
    assert collect_sorted_tuples(rejected_inserts, "write_id", "reason")[:2] == [
        (2, "full_name: not_null"),
        (4, "duplicate"),
    ]


def test_load_appends_rows_exactly_once(spark, small_dir, out):
    with stopping_before_commit():
        maintenance.load_pending_rows(spark, small_dir, out)
    outcomes = collect_sorted_tuples(
        maintenance.load_pending_rows(spark, small_dir, out)
    )
    assert (
        collect_sorted_tuples(maintenance.load_pending_rows(spark, small_dir, out))
        == outcomes
    )
    loaded_counts = Counter(
        table for _, table, outcome in outcomes if outcome == "loaded"
    )
    for name in STORED_TABLES:
        before, after = read_rows(small_dir, name), collect_dicts(
            Warehouse(spark, out).read(name)
        )
        assert (
            len(after)
            == len({row["id"] for row in after})
            == len(before) + loaded_counts[name]
        )
        assert all(row in after for row in before)


def test_updates_apply_in_order_and_atomically(spark, tables, out):
    updates = [
        write(
            "update",
            "leads",
            {"phone": "newest", "company": 5},
            at(hours=2),
            lead_id="a",
        ),
        write(
            "update",
            "leads",
            {"phone": "older", "email": None, "first_name": "loses"},
            at(hours=1),
            lead_id="a",
        ),
        write("update", "leads", {"first_name": " wins "}, at(hours=1), lead_id="a"),
        write("update", "leads", {}, at(hours=3), lead_id="a"),
        write(
            "update",
            "leads",
            {"last_name": "spoilt", "phone": "9" * 51},
            at(hours=4),
            lead_id="a",
        ),
        write("update", "leads", {"phone": "1"}, lead_id="unknown"),
    ]
    leads = [
        lead(key, email="e", last_name="kept", company="Acme", updated_at=at(days=9))
        for key in "ab"
    ]
    data_dir = tables(pending_writes=updates, leads=leads)
    for _ in range(2):
        assert collect_sorted_tuples(
            maintenance.merge_lead_updates(spark, data_dir, out)
        ) == [
            ("a", " wins ", "kept", None, "newest", 4, at(hours=3)),
            ("b", None, "kept", "e", None, 0, at(days=9)),
        ]
    warehouse = Warehouse(spark, out)
    assert collect_sorted_tuples(warehouse.read("leads"), "id", "company") == [
        (1, "Acme"),
        (2, "Acme"),
    ]
    rejected_updates = warehouse.read("refused_lead_updates")
    assert collect_sorted_tuples(rejected_updates, "write_id", "reason") == [
        (5, "phone: too_long"),
        (6, "no such row"),
    ]


def test_delete_leads_cascades_and_is_idempotent(spark, tables, out):
    detail_rows = [
        {"lead_id": key} for key in ("free", "free", "held", "other", "ghost", None)
    ]
    data_dir = tables(
        pending_writes=[
            write("delete", "leads", lead_id=key)
            for key in ("free", "free", "held", "ghost", None)
        ],
        leads=[lead(key, email="same@h") for key in ("free", "held", "other")],
        campaign_leads=[{"lead_id": "held"}, {"lead_id": "ghost"}],
        **dict.fromkeys(LEAD_DETAIL_TABLES, detail_rows),
    )
    with stopping_before_commit():
        maintenance.delete_leads(spark, data_dir, data_dir)
    assert Warehouse(spark, data_dir).read("scores").count() == len(detail_rows)
    for _ in range(2):
        assert collect_sorted_tuples(
            maintenance.delete_leads(spark, data_dir, data_dir)
        ) == [
            ("free", "deleted", 2, 2, 2),
            ("ghost", "unknown", 0, 0, 0),
            ("held", "blocked", 0, 0, 0),
        ]
    warehouse = Warehouse(spark, data_dir)
    assert collect_sorted_tuples(warehouse.read("leads"), "lead_id") == [
        ("held",),
        ("other",),
    ]
    for name in LEAD_DETAIL_TABLES:
        assert collect_sorted_tuples(warehouse.read(name), "lead_id") == [
            (None,),
            ("ghost",),
            ("held",),
            ("other",),
        ]


def test_only_campaigns_without_members_are_deleted(spark, tables, out):
    data_dir = tables(
        pending_writes=[
            write("delete", "campaigns", campaign_id=key)
            for key in ("empty", "used", "ghost")
        ],
        campaigns=[
            {"campaign_id": key, "name": key} for key in ("empty", "used", "other")
        ],
        campaign_leads=[{"campaign_id": "used"}, {"campaign_id": "ghost"}],
    )
    outcomes = maintenance.delete_campaigns(spark, data_dir, out)
    assert collect_sorted_tuples(outcomes) == [
        ("empty", "deleted", 0),
        ("ghost", "unknown", 1),
        ("used", "blocked", 1),
    ]
    assert collect_sorted_tuples(Warehouse(spark, out).read("campaigns"), "name") == [
        ("other",),
        ("used",),
    ]


def test_backfilled_validation_makes_lead_eligible_for_export(spark, tables):
    emails = {
        "new": " Ada@ACME.example",
        "checked": "Ada@acme.example",
        "unanswered": "down@acme.example",
    }
    data_dir = tables(
        leads=[lead(key, email=email, company=key) for key, email in emails.items()],
        scores=[{"lead_id": key, "tier": "A"} for key in emails],
        validations=[{"lead_id": "checked", "deliverable": False}],
        verify_replies=[
            make_reply(make_verification_body(), email=emails["checked"]),
            make_reply(None, email=emails["unanswered"]),
        ],
        enrich_replies=[
            make_reply(make_research_body("Anvils"), company="checked"),
            make_reply(make_research_body(None), company="new"),
        ],
    )
    assert crm.crm_contacts(spark, data_dir).isEmpty()
    backfilled = maintenance.backfill_lead_details(spark, data_dir, data_dir)
    assert collect_sorted_tuples(backfilled) == [
        ("checked", "enrichments", 1),
        ("new", "validations", 1),
    ]
    assert maintenance.backfill_lead_details(spark, data_dir, data_dir).isEmpty()
    assert collect_sorted_tuples(crm.crm_contacts(spark, data_dir), "EMAIL") == [
        ("ada@acme.example",)
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, data_dir).read("enrichments"), "company_desc", "enriched_at"
    ) == [("Anvils", at())]


@pytest.mark.parametrize("table", STORED_TABLES)
def test_table_round_trips_through_csv_dump(spark, medium_dir, tmp_path, out, table):
    def format_csv_field(value):
        if value is None or isinstance(value, bool):
            return {None: "", True: "t", False: "f"}[value]
        text = (
            str(value).rstrip("0")
            if isinstance(value, datetime) and value.microsecond
            else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if value == "" or set(text) & set(',"\r\n')
            else text
        )

    rows = read_rows(medium_dir, table)
    records = [rows[0].keys(), *(row.values() for row in rows)]
    (tmp_path / "dump.csv").write_bytes(
        "".join(
            ",".join(map(format_csv_field, record)) + "\n" for record in records
        ).encode()
    )
    assert (
        collect_dicts(
            maintenance.import_table_dump(
                spark, out, table=table, source=str(tmp_path / "dump.csv")
            )
        )
        == rows
    )
