"""Test the CRM export with synthetic contacts."""

import csv
import io
import itertools
import logging
import re
from pathlib import Path

import pytest

from leadflow.plans import crm, reports
from leadflow.sources import crm_file
from leadflow.sources.filesystem import Files
from tests.support import at, lead, settings, collect_sorted_tuples

HEADER = "EMAIL;PRENOM;NOM"


@pytest.fixture
def qualified(tables):
    """Return a factory that builds tables of deliverable, tier A leads from (lead, score) pairs."""

    def build(*scored_leads):
        return tables(
            leads=[row for row, _ in scored_leads],
            scores=[
                {"lead_id": row["lead_id"], "score": score, "tier": "A"}
                for row, score in scored_leads
            ],
            validations=[
                {"lead_id": row["lead_id"], "deliverable": True}
                for row, _ in scored_leads
            ],
        )

    return build


def read_csv_records(directory):
    files = sorted(Path(directory).glob("contacts-*.csv"))
    readers = (
        csv.reader(io.StringIO(file.read_bytes().decode(), newline=""), delimiter=";")
        for file in files
    )
    return [record for reader in readers for record in list(reader)[1:]]


def test_deduplication_prefers_null_score_then_highest_score_then_lowest_lead_id(
    spark, qualified
):
    candidates = [
        ("a", "x", 90),
        ("b", "x", None),
        ("c", "y", 60),
        ("d", "Y", 90),
        ("f", "z", 70),
        ("e", "z", 70),
    ]
    data_dir = qualified(
        *(
            (lead(key, email=f" {local_part}@h ", first_name=key), score)
            for key, local_part, score in candidates
        )
    )
    assert collect_sorted_tuples(
        crm.crm_contacts(spark, data_dir), "EMAIL", "PRENOM"
    ) == [("x@h", "b"), ("y@h", "d"), ("z@h", "e")]


def test_single_file_export_matches_expected_bytes(spark, qualified, tmp_path):
    data_dir = qualified(
        (
            lead(
                "a",
                email="#a@h",
                first_name=" Zoé ",
                last_name='o"n;x',
                phone="06 39 98 12 34",
            ),
            60,
        ),
        (lead("b", email="B@H", last_name="Strauß\t"), 90),
        (lead("c", email="c@h", first_name="two\r\nlines"), None),
    )
    path = tmp_path / "new folder" / "contacts.csv"
    for _ in range(2):
        assert (
            crm.crm_contacts(spark, data_dir, str(path), single_file=True).count() == 3
        )
    assert path.read_bytes().decode() == (
        f"{HEADER};SMS;LANDLINE_NUMBER;WHATSAPP\n"
        'c@h;"two\r\nlines";;;;\n'
        "b@h;;STRAUSS;;;\n"
        '#a@h;Zoé;"O""N;X";33639981234;33639981234;33639981234\n'
    )
    dir_entries = {file.name for file in path.parent.iterdir() if file.suffix != ".crc"}
    assert dir_entries == {"contacts.csv", "contacts.csv.superseded"}


def test_special_characters_round_trip_with_minimal_quoting(spark, qualified, out):
    names = [
        "".join(chars)
        for chars in itertools.product("a;\"\r\n #\\\0é',\ufeff", repeat=3)
    ]
    data_dir = qualified(
        *(
            (lead(f"{n:04}", email=f"{name}@{n}", first_name=name), 1)
            for n, name in enumerate(names)
        )
    )
    contacts = sorted(
        (f"{name}@{n}".strip(), name.strip(), "") for n, name in enumerate(names)
    )

    def quote_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if re.search('[;"\r\n]', value)
            else value
        )

    assert collect_sorted_tuples(crm.crm_csv(spark, data_dir, out)) == [
        (row[0], ";".join(map(quote_field, row))) for row in contacts
    ]
    assert (
        collect_sorted_tuples(
            crm.crm_contacts(spark, data_dir, out, single_file=True), *HEADER.split(";")
        )
        == contacts
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert (
            collect_sorted_tuples(
                crm_file.read_crm_file(spark, out), *HEADER.split(";")
            )
            == contacts
        )


def test_phone_column_detection_includes_dropped_rows(spark, qualified):
    contact = (lead("a", email="a@h", phone="n/a"), 90)
    assert collect_sorted_tuples(crm.crm_contacts(spark, qualified(contact))) == [
        ("a@h", "", "", None, None, None)
    ]
    expected_with_phones = [("a@h", "", "", "", "", "")]
    assert (
        collect_sorted_tuples(crm.crm_contacts(spark, qualified(contact), phones=True))
        == expected_with_phones
    )
    for email in ("a@h", "no address", None):
        dropped = (lead("b", email=email, phone="33"), 5)
        assert (
            collect_sorted_tuples(crm.crm_contacts(spark, qualified(contact, dropped)))
            == expected_with_phones
        )


def test_empty_export_writes_header(spark, tables, out):
    assert crm.crm_contacts(spark, tables(), out).isEmpty()
    assert [file.read_text() for file in Path(out).glob("contacts-*.csv")] == [
        HEADER + "\n"
    ]


def test_multi_file_export_preserves_order_and_overwrite_removes_stale_files(
    spark, qualified, out, monkeypatch, caplog
):
    scores = [None] * 5 + list(range(100)) * 2
    data_dir = qualified(
        *(
            (lead(f"{n}", email=f"{n}@h", first_name=str(score)), score)
            for n, score in enumerate(scores)
        )
    )
    monkeypatch.setattr(crm_file, "RECORDS_PER_FILE", 10)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), caplog.at_level(logging.INFO, "leadflow"):
        crm.crm_contacts(spark, data_dir, out)
    assert "exported 205 contacts" in caplog.text
    assert [record[1] for record in read_csv_records(out)] == ["None"] * 5 + [
        str(n // 2) for n in range(199, -1, -1)
    ]

    unrelated_file = Path(out, "notes.csv")
    unrelated_file.write_text("not part of the export\nat all\n")
    assert (
        crm.crm_contacts(spark, qualified((lead("a", email="a@h"), 1)), out).count()
        == 1
    )
    assert read_csv_records(out) == [["a@h", "", ""]]
    assert sorted(Path(out).glob("*.csv")) == [
        Path(out, "contacts-000000.csv"),
        unrelated_file,
    ]


def test_switching_between_file_and_directory_archives_previous_export(
    spark, qualified, out
):
    for run_index, single_file in enumerate([False, True, False]):
        data_dir = qualified((lead("a", email=f"{run_index}@h"), 1))
        assert collect_sorted_tuples(
            crm.crm_csv(spark, data_dir, out, single_file=single_file), "EMAIL"
        ) == [(f"{run_index}@h",)]
        assert Path(out).is_file() == single_file
    archived_dir, archived_file = sorted(Path(f"{out}.superseded").glob("*/out"))
    assert (
        read_csv_records(archived_dir) == [["0@h", "", ""]]
        and archived_file.read_text() == f"{HEADER}\n1@h;;\n"
    )


def test_export_does_not_overwrite_unrelated_files(spark, tables, tmp_path):
    unrelated_file = tmp_path / "notes.csv"
    unrelated_file.write_text("mine")
    for path, single_file in (
        (tmp_path, True),
        (unrelated_file, True),
        (unrelated_file, False),
    ):
        with pytest.raises(ValueError, match="an export"):
            crm.crm_contacts(spark, tables(), str(path), single_file=single_file)
    assert unrelated_file.read_text() == "mine"


def test_interrupted_publish_does_not_mix_old_and_new_contacts(
    spark, qualified, out, monkeypatch
):
    old_dir, new_dir = (
        qualified(*((lead(key, email=f"{key}@{domain}"), 1) for key in "abc"))
        for domain in ("old", "new")
    )
    monkeypatch.setattr(crm_file, "RECORDS_PER_FILE", 1)
    crm.crm_contacts(spark, old_dir, out)
    original_publish = Files.publish

    def fail_on_second_file(fs, staged, target):
        if target == f"{out}/contacts-000001.csv":
            raise OSError("stopped for the test")
        original_publish(fs, staged, target)

    monkeypatch.setattr(Files, "publish", fail_on_second_file)
    with pytest.raises(OSError, match="stopped"):
        crm.crm_contacts(spark, new_dir, out)
    assert (
        all(record[0].endswith("@new") for record in read_csv_records(out))
        and not Path(out, "_SUCCESS").exists()
    )


def test_default_export_name_includes_date(spark, tables, caplog):
    with caplog.at_level(logging.INFO, "leadflow"):
        crm.crm_contacts(spark, tables())
    assert re.search(r"/crm_contacts_\d{8}$", caplog.text, re.MULTILINE)


@pytest.mark.parametrize(
    "job", [crm.crm_contacts, crm.crm_export_delta, reports.qualified_leads]
)
def test_rejects_empty_tier_list(spark, small_dir, job):
    with pytest.raises(ValueError, match="tier"):
        job(spark, small_dir, tiers=[])


def test_delta_export_contains_only_added_and_changed_contacts(spark, tables, out):
    old_ts, new_ts = at(days=-1), at()
    entries = [
        ("a", "same@h", "Ann", 60, old_ts, None),
        ("b", "same@h", "Ann", 90, new_ts, old_ts),
        ("c", "changed@h", "Old", 60, None, old_ts),
        ("d", "changed@h", "New", None, new_ts, old_ts),
        ("e", "added@h", "Eve", 70, old_ts, new_ts),
    ]
    data_dir = tables(
        leads=[
            lead(key, email=email, first_name=name) for key, email, name, *_ in entries
        ],
        scores=[
            {"lead_id": row[0], "tier": "B", "score": row[3], "scored_at": row[4]}
            for row in entries
        ],
        validations=[
            {"lead_id": row[0], "deliverable": True, "validated_at": row[5]}
            for row in entries
        ],
    )
    assert collect_sorted_tuples(crm.crm_export_delta(spark, data_dir, out)) == [
        ("added@h", "added", "Eve", "", ""),
        ("changed@h", "changed", "New", "", ""),
    ]
    exported_records = read_csv_records(f"{out}/crm-changes-since-20251201")
    assert [record[:2] for record in exported_records] == [
        ["changed@h", "New"],
        ["added@h", "Eve"],
    ]
