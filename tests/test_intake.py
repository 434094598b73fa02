"""Test ingestion of synthetic JSON submissions and CSV lead lists, including deliberately malformed input."""

import json

from leadflow.plans import intake
from leadflow.sources.warehouse import Warehouse
from tests.support import (
    START,
    collect_dicts,
    payload,
    settings,
    submission,
    collect_sorted_tuples,
)


def csv_lines(*lines):
    rows = enumerate(["\ufefffull_name,email,company,role,sector,source", *lines], 1)
    return [
        {
            "file_name": "a.csv",
            "line_no": line_no,
            "uploaded_at": START,
            "line_text": text,
        }
        for line_no, text in rows
    ]


def test_defaults_apply_to_missing_fields_only(spark, tables):
    rows = [
        submission(
            1, email="\xa0Ada@ACME.example\n", full_name=" 100% {Ada} ", note="dropped"
        ),
        submission(2, sector=None, source=None, role=""),
    ]
    first, second = collect_dicts(
        intake.ingest_json(spark, tables(submissions=rows)).orderBy("ingest_id")
    )
    assert (first["email"], first["sector"], first["source"]) == (
        "Ada@acme.example",
        "",
        "webhook",
    )
    assert first["message"] == "Lead  100% {Ada}  queued for processing"
    assert "note" not in json.loads(first["raw_data"])
    assert json.loads(second["raw_data"]) == json.loads(
        payload(sector=None, source=None, role="")
    )


def test_writes_leads_receipts_and_quarantine(spark, tables, out):
    rows = [
        submission(1),
        submission(1),
        submission(2),
        submission(3, email="nobody", role=None),
    ]
    data_dir = tables(submissions=rows)
    for _ in range(2):
        statuses = collect_sorted_tuples(
            intake.ingest_json(spark, data_dir, out), "ingest_id", "status"
        )
    assert statuses == [(1, "accepted"), (2, "accepted"), (3, "quarantined")]
    warehouse = Warehouse(spark, out)
    receipts = collect_sorted_tuples(
        warehouse.read("receipts"), "ingest_id", "status", "lead_id"
    )
    assert receipts == [(1, "accepted", None), (2, "accepted", None)]
    assert collect_sorted_tuples(
        warehouse.read("intake_quarantine"), "payload", "reason"
    ) == [(rows[3]["payload"], "email: bad_syntax, role: null")]


def test_reports_all_validation_errors(spark, tables):
    payloads = [
        None,
        payload() + " thanks",
        '{"Full_name": "x", "email": 5, "company": null, "role": [], "sector": 1, "source": null}',
        payload(email=""),
        payload(role=7)[:-1] + ', "role": "the last one counts"}',
    ]
    data_dir = tables(
        submissions=[{"received_at": START, "payload": text} for text in payloads]
    )
    assert collect_sorted_tuples(intake.validate_payloads(spark, data_dir)) == [
        (1, "payload", "not_object"),
        (2, "payload", "not_object"),
        (3, "company", "null"),
        (3, "email", "wrong_type"),
        (3, "full_name", "missing"),
        (3, "role", "wrong_type"),
        (3, "sector", "wrong_type"),
        (4, "email", "bad_syntax"),
    ]


def test_csv_lines_are_parsed_strictly(spark, tables):
    null_fields = (None,) * 6
    expected = {
        "Ada, A@B.example ,Acme,CTO,,": (
            "accepted",
            "Ada",
            "A@b.example",
            "Acme",
            "CTO",
            "",
            "webhook",
        ),
        '"A, ""B""",a@b.c,5" Co, ,"",x': (
            "accepted",
            'A, "B"',
            "a@b.c",
            '5" Co',
            " ",
            "",
            "x",
        ),
        '#\\,a@b.c, "x","""",\0,\r': (
            "accepted",
            "#\\",
            "a@b.c",
            ' "x"',
            '"',
            "\0",
            "\r",
        ),
        '"'
        + '""' * 30000
        + '",a@b.c,C,R,S,T': ("accepted", '"' * 30000, "a@b.c", "C", "R", "S", "T"),
        '"",a@b.c,Acme,CTO,,': ("invalid", *null_fields),
        "full_name,email,company,role,sector,source": ("invalid", *null_fields),
        ",,,,,": ("invalid", *null_fields),
        "Ada,a@b.c,Acme,CTO,": ("malformed", *null_fields),
        "Ada,a@b.c,Acme,CTO,,,": ("malformed", *null_fields),
        '"Ada,a@b.c,Acme,CTO,,': ("malformed", *null_fields),
        '"Ada" ,a@b.c,Acme,CTO,,': ("malformed", *null_fields),
        'Ada,a@b.c,Acme,CTO,,"x""': ("malformed", *null_fields),
        " ": ("malformed", *null_fields),
    }
    result_df = intake.ingest_csv(spark, tables(csv_lines=csv_lines(*expected, "")))
    assert [row[2:] for row in collect_sorted_tuples(result_df)] == list(
        expected.values()
    )


def test_csv_ingestion_appends_submissions_idempotently(spark, tables):
    line = "Ada,a@b.example,Acme,CTO,,"
    data_dir = tables(
        csv_lines=csv_lines(line, line, "broken"),
        submissions=[submission(2), submission(3)],
    )
    for _ in range(2):
        intake.ingest_csv(spark, data_dir, data_dir)
    assert collect_sorted_tuples(
        intake.ingest_json(spark, data_dir), "ingest_id", "status"
    ) == [(i, "accepted") for i in (-4, -3, 2, 3)]
    assert Warehouse(spark, data_dir).read("submissions").count() == 4
    quarantine_df = Warehouse(spark, data_dir).read("csv_quarantine")
    assert collect_sorted_tuples(
        quarantine_df, "file_name", "line_no", "line_text"
    ) == [("a.csv", 4, "broken")]


def test_landing_preserves_line_numbers_across_file_splits(spark, tmp_path, out):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    (source_dir / "prospects été.csv").write_text(
        "".join(f"línea {line_no}\r\n" for line_no in range(1, 3001)), "utf-8"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        intake.land_csv_files(spark, out, source=str(source_dir))
    (source_dir / "later.csv").write_text("línea 1\nlínea 2", "utf-8")
    lines = collect_dicts(intake.land_csv_files(spark, out, source=str(source_dir)))
    assert len(lines) == len({line["line_id"] for line in lines}) == 3002
    assert all(line["line_text"] == f"línea {line['line_no']}" for line in lines)


def test_ingests_landed_json_files(spark, tmp_path, out):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    (source_dir / "feed.jsonl").write_bytes(
        f"{payload()}\n\n{payload()}\n".encode() + b'{"cut": "\xff'
    )
    for _ in range(2):
        intake.land_json_files(spark, out, source=str(source_dir))
    assert collect_sorted_tuples(intake.ingest_json(spark, out), "status") == [
        ("accepted",),
        ("accepted",),
        ("quarantined",),
    ]
