"""Tests that chained jobs sharing an output directory see existing rows and each other's writes. All data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadflow.plans import flows, intake, maintenance, qualification
from leadflow.sources.warehouse import Warehouse
from tests.support import (
    START,
    lead,
    make_reply,
    make_score_body,
    stopping_before_commit,
    submission,
    collect_sorted_tuples,
    make_verification_body,
    write,
)


def make_csv_line(text):
    return {
        "file_name": "fair.csv",
        "line_no": 2,
        "uploaded_at": START,
        "line_text": text,
    }


@pytest.fixture
def data(tables):
    return tables(
        submissions=[submission(1)],
        csv_lines=[make_csv_line("Lis,lis@acme.example,Acme,CEO,,")],
        verify_replies=[
            make_reply(make_verification_body(), email=f"{local_part}@acme.example")
            for local_part in ("ada", "lis")
        ],
        score_replies=[
            make_reply(make_score_body(), ingest_id=ingest_id) for ingest_id in (1, -2)
        ],
        leads=[lead("old", email="old@h")],
        scores=[{"lead_id": "old", "score": 60, "tier": "B"}],
        validations=[{"lead_id": "old", "deliverable": True}],
        pending_writes=[
            write("insert", "scores", {}, lead_id="old"),
            write("delete", "leads", lead_id="old"),
        ],
    )


def test_existing_leads_remain_visible_after_qualification(spark, data, out):
    qualification.qualify_leads(spark, data, out)
    assert collect_sorted_tuples(
        maintenance.load_pending_rows(spark, data, out), "outcome"
    ) == [("loaded",)]
    contacts = collect_sorted_tuples(
        flows.intake_to_crm(spark, data, out), "EMAIL", "is_new"
    )
    assert contacts == [("ada@acme.example", True), ("old@h", False)]
    for table_name, expected_count in (("leads", 2), ("scores", 3), ("validations", 2)):
        ids = collect_sorted_tuples(Warehouse(spark, out).read(table_name), "id")
        assert len(ids) == len(set(ids)) == expected_count


def test_existing_lead_deleted_after_qualification_stays_deleted(spark, data, out):
    qualification.qualify_leads(spark, data, out)
    assert collect_sorted_tuples(maintenance.delete_leads(spark, data, out)) == [
        ("old", "deleted", 1, 1, 0)
    ]
    assert collect_sorted_tuples(flows.intake_to_crm(spark, data, out), "EMAIL") == [
        ("ada@acme.example",)
    ]


def test_ingested_csv_leads_are_qualified_with_submissions(spark, data, out):
    intake.ingest_csv(spark, data, out)
    contacts = collect_sorted_tuples(flows.intake_to_crm(spark, data, out), "EMAIL")
    assert contacts == [("ada@acme.example",), ("lis@acme.example",), ("old@h",)]


def test_merging_independently_qualified_directories_raises(spark, data, out):
    qualification.qualify_leads(spark, data, out)
    qualification.qualify_leads(spark, data, data)
    with pytest.raises(ValueError, match="new output folder"):
        maintenance.delete_leads(spark, data, out)


def test_catch_all_emails_are_excluded_from_qualification_export_and_enrollment(
    spark, tables, out
):
    verification_fields = {
        "fine": {"accept_all": "true"},
        "flagged": {"accept_all": True},
        "named": {"status": "accept_all"},
    }
    data_dir = tables(
        submissions=[
            submission(n, email=f"{local_part}@x.example", sector="Retail")
            for n, local_part in enumerate(verification_fields)
        ],
        verify_replies=[
            make_reply(
                make_verification_body(**fields), email=f"{local_part}@x.example"
            )
            for local_part, fields in verification_fields.items()
        ],
        score_replies=[make_reply(make_score_body(), ingest_id=n) for n in range(3)],
        leads=[
            lead("a", email="Fine@x.example", sector="Retail"),
            lead("b", email="b@h", sector="Retail"),
        ]
        + [lead("c", email="c@h")],
        scores=[{"lead_id": lead_id, "score": 60, "tier": "B"} for lead_id in "abc"],
        validations=[
            {
                "lead_id": lead_id,
                "deliverable": True,
                "is_catch_all": lead_id == "b" or None,
            }
            for lead_id in "abc"
        ],
        campaigns=[{"campaign_id": "shops", "segment": "Retail", "status": "active"}],
    )
    expected = [("c@h", "", 60, False, 0), ("fine@x.example", "shops", 85, True, 2)]
    assert (
        collect_sorted_tuples(flows.intake_to_campaigns(spark, data_dir, out))
        == expected
    )
    assert collect_sorted_tuples(
        flows.intake_to_campaigns(spark, data_dir, out), "new_members"
    ) == [(0,), (0,)]
    warehouse = Warehouse(spark, out)
    assert collect_sorted_tuples(warehouse.read("outcomes"), "ingest_id", "reason") == [
        (0, None),
        (1, "catch_all"),
        (2, "catch_all"),
    ]
    assert (
        warehouse.read("leads").count(),
        warehouse.read("campaign_leads").count(),
    ) == (4, 2)


def test_purge_removes_email_from_all_output_files(spark, tables, out):
    emails = {
        "gone": " Gone@x.example",
        "twin": "shared@x.example",
        "held": "shared@x.example",
    }
    data_dir = tables(
        leads=[lead(key, email=email) for key, email in emails.items()],
        scores=[{"lead_id": "gone"}, {"lead_id": None}],
        campaign_leads=[{"lead_id": "held"}],
        pending_writes=[write("delete", "leads", lead_id=key) for key in emails],
        submissions=[submission(7, email="GONE@x.example", role=None)] * 2
        + [submission(8, email="shared@x.example")],
        csv_lines=[
            make_csv_line("G,gone@x.example,Acme,CEO,,"),
            make_csv_line("malformed"),
        ],
        verify_replies=[
            make_reply(None, email=key)
            for key in ("gone@x.example", "shared@x.example", "gone@X.example ")
        ],
        score_replies=[make_reply(None, ingest_id=8), make_reply(None, ingest_id=7)],
    )
    with stopping_before_commit():
        maintenance.purge_deleted_leads(spark, data_dir, out)
    for _ in range(2):
        assert collect_sorted_tuples(
            maintenance.purge_deleted_leads(spark, data_dir, out)
        ) == [
            ("csv_lines", 1, 1),
            ("leads", 1, 1),
            ("leads", 2, 1),
            ("score_replies", 2, 1),
            ("scores", 1, 1),
            ("submissions", 7, 2),
            ("verify_replies", 1, 1),
            ("verify_replies", 3, 1),
        ]
    output_text = str(
        [pq.read_table(file).to_pylist() for file in Path(out).rglob("*.parquet")]
    ).lower()
    assert "gone" not in output_text
    assert [
        Warehouse(spark, out).read(name).count()
        for name in ("leads", "submissions", "verify_replies")
    ] == [1] * 3
    with pytest.raises(ValueError, match="new folder"):
        maintenance.purge_deleted_leads(spark, data_dir, data_dir)
