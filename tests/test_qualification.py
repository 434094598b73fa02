"""Tests for lead qualification using synthetic submissions and provider replies."""

import json
import uuid

import pytest

from leadflow.plans import crm, flows, qualification
from leadflow.plans.qualification_sql import QUALIFY_LEADS_SQL
from leadflow.schema import LEAD_DETAIL_TABLES, STORED_TABLES
from leadflow.sources.crm_file import read_crm_file
from leadflow.sources.warehouse import Warehouse
from tests.support import (
    INPUT_TABLES,
    START,
    make_arrow_table,
    assert_matches_sql,
    at,
    collect_dicts,
    lead,
    read_rows,
    make_reply,
    make_research_body,
    make_score_body,
    stopping_before_commit,
    submission,
    collect_sorted_tuples,
    make_verification_body,
)

POPULATED_TABLES = ("leads", *LEAD_DETAIL_TABLES)


@pytest.fixture
def feed(tables):
    return tables(
        submissions=[
            submission(1),
            submission(1),
            submission(2, email="broken"),
            submission(3, email="low@x.example"),
            submission(4, email="unasked@x.example"),
            submission(5, company="Unknown"),
            submission(6, company="Silent"),
            submission(7),
            submission(8),
            submission(9, full_name="n" * 256),
            submission(10, full_name="😀" * 255, sector=None),
        ],
        verify_replies=[
            make_reply(make_verification_body(90), email="ada@acme.example"),
            make_reply(make_verification_body(60), email="low@x.example"),
        ],
        enrich_replies=[
            make_reply(make_research_body(), company="Acme"),
            make_reply(make_research_body(None), company="Silent"),
        ],
        score_replies=[
            *(
                make_reply(make_score_body(), ingest_id=ingest_id)
                for ingest_id in (1, 2, 3, 5, 9, 10)
            ),
            make_reply(make_score_body(score=101), ingest_id=6),
            make_reply(make_score_body(score=101), ingest_id=8),
        ],
    )


def test_outcomes_and_dead_letters(spark, feed, out):
    outcomes = collect_sorted_tuples(qualification.qualify_leads(spark, feed, out))
    assert [row[:-1] for row in outcomes] == [
        (1, "processed", None, 85, "A", True),
        (2, "quarantined", None, None, None, False),
        (3, "rejected", "email_invalid", None, None, False),
        (4, "rejected", "email_invalid", None, None, False),
        (5, "processed", None, 85, "A", True),
        (6, "processed", None, 0, "C", True),
        (7, "processed", None, 0, "C", True),
        (8, "processed", None, 101, "A", False),
        (9, "processed", None, 85, "A", False),
        (10, "processed", None, 85, "A", True),
    ]
    lead_ids = {lead_id for *_, lead_id in outcomes if lead_id}
    assert len(lead_ids) == 5 and all(
        str(uuid.UUID(lead_id)) == lead_id for lead_id in lead_ids
    )
    warehouse = Warehouse(spark, out)
    assert collect_sorted_tuples(warehouse.read("quarantine"), "ingest_id") == [(2,)]
    assert collect_sorted_tuples(
        warehouse.read("dead_letters"), "ingest_id", "stage", "reason"
    ) == [
        (2, "intake", "email: bad_syntax"),
        (4, "verify", "no_reply"),
        (5, "enrich", "no_reply"),
        (6, "enrich", "no_text"),
        (6, "score", "no_research_text"),
        (7, "score", "no_reply"),
        (8, "store", "refused: assessment"),
        (9, "store", "refused: full_name"),
    ]


def test_output_tables_match_schema_and_have_one_row_per_stored_lead(spark, feed, out):
    lead_ids = collect_sorted_tuples(
        qualification.qualify_leads(spark, feed, out, model_label="m2").filter(
            "stored"
        ),
        "lead_id",
    )
    warehouse = Warehouse(spark, out)
    rows = {}
    for name in POPULATED_TABLES:
        df = spark.read.parquet(*warehouse.live_paths(name))
        assert df.schema == STORED_TABLES[name].schema
        assert collect_sorted_tuples(df, "lead_id") == lead_ids
        assert df.select("id").dropna().distinct().count() == len(lead_ids)
        (rows[name],) = collect_dicts(
            df.join(
                warehouse.read("outcomes").filter("ingest_id = 1"),
                "lead_id",
                "left_semi",
            )
        )
    assert rows["leads"]["first_name"] is rows["leads"]["phone"] is None
    assert json.loads(rows["leads"]["raw_data"])["source"] == "webhook"
    assert rows["leads"]["created_at"] == rows["scores"]["scored_at"] is not None
    assert rows["scores"]["model_used"] == "m2"
    assert [
        rows["validations"][flag]
        for flag in ("deliverable", "is_catch_all", "mx_found")
    ] == [True, False, False]
    assert rows["enrichments"]["raw_response"] == make_research_body()


def test_verification_threshold_is_configurable(spark, feed):
    outcomes = qualification.qualify_leads(spark, feed, threshold=60)
    assert collect_sorted_tuples(outcomes.filter("ingest_id = 3"), "status") == [
        ("processed",)
    ]


def test_rejects_invalid_model_label(spark, feed):
    with pytest.raises(ValueError, match="model label"):
        qualification.qualify_leads(spark, feed, model_label="")


def test_interrupted_run_resumes_without_duplicating_leads(
    spark, small_dir, tables, out
):
    rows = {name: read_rows(small_dir, name) for name in INPUT_TABLES}
    first_batch = rows["submissions"][::2]
    qualification.qualify_leads(
        spark, tables(**{**rows, "submissions": first_batch}), out
    )
    with stopping_before_commit():
        qualification.qualify_leads(spark, small_dir, out)
    first_batch_ids = {row["ingest_id"] for row in first_batch}
    assert Warehouse(spark, out).read("outcomes").count() == len(first_batch_ids)

    for _ in range(2):
        outcomes = qualification.resume_qualification(spark, small_dir, out)
    assert_matches_sql(outcomes.drop("run_number"), QUALIFY_LEADS_SQL, small_dir)
    runs = collect_sorted_tuples(outcomes, "ingest_id", "run_number")
    assert all(
        run == (1 if ingest_id in first_batch_ids else 2) for ingest_id, run in runs
    )
    warehouse = Warehouse(spark, out)
    assert warehouse.last_run == 2
    for name in POPULATED_TABLES:
        assert collect_sorted_tuples(
            warehouse.read(name), "lead_id"
        ) == collect_sorted_tuples(outcomes.filter("stored"), "lead_id")
        assert (
            warehouse.read(name).select("id").distinct().count()
            == warehouse.read(name).count()
        )


def test_dead_letter_replay_stores_previously_failed_leads(spark, feed, out):
    qualification.qualify_leads(spark, feed, out)
    late_replies = {
        "verify_replies": [
            make_reply(
                make_verification_body(), at(days=1), email=f"{local_part}@x.example"
            )
            for local_part in ("unasked", "low")
        ],
        "enrich_replies": [
            make_reply(make_research_body("Found"), at(days=1), company="Unknown")
        ],
        "score_replies": [
            make_reply(make_score_body() if n > 5 else None, at(days=1), ingest_id=n)
            for n in (5, 7, 8)
        ],
    }
    for name, rows in late_replies.items():
        Warehouse(spark, feed).append_numbered(
            name, spark.createDataFrame(make_arrow_table(name, rows))
        )

    still_failing = [(4, 0, True), (6, 0, True), (9, 85, False)]
    for expected in (
        sorted([*still_failing, (5, 85, True), (7, 85, True), (8, 85, True)]),
        still_failing,
    ):
        assert (
            collect_sorted_tuples(
                qualification.replay_dead_letters(spark, feed, out),
                "ingest_id",
                "score",
                "stored",
            )
            == expected
        )
    stored = collect_sorted_tuples(
        qualification.persist_results(spark, feed, out),
        "ingest_id",
        "score",
        "company_desc",
    )
    assert [row[:2] for row in stored] == [
        (1, 85),
        (4, 0),
        (5, 85),
        (6, 0),
        (7, 85),
        (8, 85),
        (10, 85),
    ]
    assert stored[2][2] == "Found" and Warehouse(spark, out).read("scores").count() == 8
    dead_letters = (
        Warehouse(spark, out).read("dead_letters").filter("ingest_id in (4, 7, 9)")
    )
    assert collect_sorted_tuples(dead_letters, "ingest_id", "stage", "resolved") == [
        (4, "score", False),
        (4, "verify", True),
        (7, "score", True),
        (9, "store", False),
    ]


def test_lead_scored_during_outage_is_exported_after_replay(spark, tables, out):
    base_tables = {
        "submissions": [submission(1)],
        "verify_replies": [
            make_reply(make_verification_body(), email="ada@acme.example")
        ],
    }
    initial_outcome = qualification.qualify_leads(
        spark, tables(**base_tables), out
    ).first()
    assert initial_outcome.stored and crm.crm_contacts(spark, out).isEmpty()
    replay_dir = tables(
        **base_tables, score_replies=[make_reply(make_score_body(), ingest_id=1)]
    )
    assert (
        qualification.replay_dead_letters(spark, replay_dir, out).first().lead_id
        == initial_outcome.lead_id
    )
    assert collect_sorted_tuples(crm.crm_contacts(spark, out), "EMAIL") == [
        ("ada@acme.example",)
    ]


def test_truncates_long_status_and_stores_error_page_as_json_string(spark, tables, out):
    bodies = {"Page": '[<h1>"502"</h1>\n]', "Empty": "", "Null": "null", "None": None}
    data_dir = tables(
        submissions=[
            submission(n, company=company) for n, company in enumerate(bodies)
        ],
        verify_replies=[
            make_reply(
                make_verification_body(status="😀" * 51), email="ada@acme.example"
            )
        ],
        enrich_replies=[
            make_reply(body, company=company) for company, body in bodies.items()
        ],
    )
    assert (
        collect_sorted_tuples(
            qualification.persist_results(spark, data_dir, out), "email_status"
        )
        == [("😀" * 50,)] * 4
    )
    raw_responses = [
        text
        for (text,) in collect_sorted_tuples(
            Warehouse(spark, out).read("enrichments"), "raw_response"
        )
    ]
    assert raw_responses == [None, '""', json.dumps(bodies["Page"]), "null"]


def test_direct_records_are_qualified_without_normalization(spark, tables, out):
    payloads = [
        '{"email": " A@B ", "role": 5, "extra": [1]}',
        '{"email": " A@B ", "full_name": null}',
        '{"email": null}',
        "[]",
    ]
    data_dir = tables(
        submissions=[
            {"received_at": START, "payload": payload} for payload in payloads
        ],
        verify_replies=[make_reply(make_verification_body(), email=" A@B ")],
    )
    assert collect_sorted_tuples(
        qualification.qualify_direct_records(spark, data_dir, out)
    ) == [
        (
            1,
            "",
            " A@B ",
            "",
            None,
            "",
            "webhook",
            "processed",
            0,
            "C",
            True,
            payloads[0],
        ),
        (
            2,
            None,
            " A@B ",
            "",
            "",
            "",
            "webhook",
            "processed",
            0,
            "C",
            False,
            payloads[1],
        ),
        (
            3,
            "",
            None,
            "",
            "",
            "",
            "webhook",
            "rejected",
            None,
            None,
            False,
            payloads[2],
        ),
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, out).read("quarantine"), "payload", "reason"
    ) == [("[]", "payload: not_object")]


def test_intake_to_crm_prefers_existing_leads_on_ties_and_is_idempotent(
    spark, tables, out, tmp_path
):
    emails = ["tie@x.example", "beaten@x.example"]
    data_dir = tables(
        submissions=[
            submission(ingest_id, email=email) for ingest_id, email in enumerate(emails)
        ],
        verify_replies=[
            make_reply(make_verification_body(), email=email) for email in emails
        ],
        score_replies=[
            make_reply(make_score_body(), ingest_id=ingest_id) for ingest_id in (0, 1)
        ],
        leads=[
            lead(f"z{n}", email=email, first_name="Old")
            for n, email in enumerate(emails)
        ],
        scores=[
            {"lead_id": "z0", "score": 85, "tier": "A"},
            {"lead_id": "z1", "score": 84, "tier": "A"},
        ],
        validations=[{"lead_id": f"z{n}", "deliverable": True} for n in (0, 1)],
    )
    export_path = str(tmp_path / "export")
    for _ in range(2):
        contacts = flows.intake_to_crm(spark, data_dir, out, export_path=export_path)
    exported_rows = collect_sorted_tuples(contacts, "EMAIL", "PRENOM", "SMS", "is_new")
    assert exported_rows == [
        (emails[1], "", None, True),
        (emails[0], "Old", None, False),
    ]
    assert collect_sorted_tuples(read_crm_file(spark, export_path), "record") == [
        ("beaten@x.example;;",),
        ("tie@x.example;Old;",),
    ]
    assert Warehouse(spark, out).read("leads").select("id").distinct().count() == 4
    assert Warehouse(spark, data_dir).read("leads").count() == 2
