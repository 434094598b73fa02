"""Tests that streams match batch results despite out-of-order data, restarts and replays. Inline rows are synthetic."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from leadflow.sources.warehouse import MAX_PARTS, Warehouse
from leadflow.streaming import leads, monitors
from leadflow.streaming.runner import StreamSettings
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    lead,
    read_rows,
    make_reply,
    get_reference_sql,
    stopping_before_commit,
    submission,
    collect_sorted_tuples,
    make_verification_body,
    write,
)

SOURCE_TABLES_BY_JOB = {
    leads.stream_qualify: ["submissions"],
    leads.stream_lead_stats: ["scores"],
    leads.stream_crm_contacts: ["scores"],
    leads.stream_member_updates: ["pending_writes"],
    monitors.stream_intake_volume: ["submissions"],
    monitors.stream_submission_bursts: ["submissions"],
    monitors.stream_scoring_lag: ["submissions", "score_replies"],
}


class FileStreamSource:
    """A streaming source directory where each `deliver` call writes one file, read as its own micro-batch."""

    def __init__(self, source_dir):
        self.folder = source_dir
        self.settings = StreamSettings(source_dir=str(source_dir), files_per_batch=1)
        for table in {
            table for tables in SOURCE_TABLES_BY_JOB.values() for table in tables
        }:
            (source_dir / table).mkdir()

    def deliver(self, table, rows):
        file_index = len(list((self.folder / table).iterdir()))
        pq.write_table(make_arrow_table(table, rows), self.folder / "incomplete")
        (self.folder / "incomplete").rename(
            self.folder / table / f"{file_index}.parquet"
        )


@pytest.fixture
def inbox(tmp_path_factory):
    return FileStreamSource(tmp_path_factory.mktemp("inbox"))


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_JOB, ids=lambda job: job.__name__)
def test_matches_sql_after_out_of_order_input_restart_and_replay(
    spark, small_dir, inbox, out, tmp_path, job
):
    for table in SOURCE_TABLES_BY_JOB[job]:
        rows = read_rows(small_dir, table)
        rows += rows[:40] if table in ("submissions", "pending_writes") else []
        random.Random(8).shuffle(rows)
        for start in range(3):
            inbox.deliver(table, rows[start::3])

    with stopping_before_commit(3):
        job(spark, small_dir, out, settings=inbox.settings)
    assert_matches_sql(
        job(spark, small_dir, out, settings=inbox.settings),
        get_reference_sql(job),
        small_dir,
    )

    replay_settings = replace(
        inbox.settings,
        progress_dir=str(tmp_path / "lost"),
        files_per_batch=2,
        compact_every=2,
    )
    assert_matches_sql(
        job(spark, small_dir, out, settings=replay_settings),
        get_reference_sql(job),
        small_dir,
    )


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_JOB, ids=lambda job: job.__name__)
def test_matches_sql_on_empty_source(spark, tables, inbox, job):
    empty_dir = tables()
    assert_matches_sql(
        job(spark, empty_dir, settings=inbox.settings),
        get_reference_sql(job),
        empty_dir,
    )


def test_backfill_uses_multiple_batches_and_ignores_source_rewrite(spark, tables, out):
    data_dir = tables(leads=[lead("a")], scores=[{"lead_id": "a"}] * 100)
    leads.stream_lead_stats(spark, data_dir, out)
    assert len(Warehouse(spark, out).live_paths("score_tallies")) > 1
    warehouse = Warehouse(spark, data_dir)
    warehouse.save("scores", warehouse.read("scores").repartition(30))
    assert leads.stream_lead_stats(spark, data_dir, out).first().total == 100


def test_running_stream_picks_up_new_files_and_replies(spark, tables, inbox, out):
    data_dir = tables()

    def wait_for_run(run_number):
        deadline = time.monotonic() + 120
        while Warehouse(spark, out).last_run < run_number:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            leads.stream_qualify,
            spark,
            data_dir,
            out,
            settings=replace(inbox.settings, every="1 second"),
        )
        try:
            inbox.deliver("submissions", [submission(1)])
            wait_for_run(1)
            reply_table = make_arrow_table(
                "verify_replies",
                [make_reply(make_verification_body(), email="ada@acme.example")],
            )
            Warehouse(spark, data_dir).commit(
                append={"verify_replies": spark.createDataFrame(reply_table)}
            )
            inbox.deliver("submissions", [submission(1), submission(2)])
            wait_for_run(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_tuples(future.result(), "ingest_id", "status") == [
        (1, "rejected"),
        (2, "processed"),
    ]


def test_totals_are_published_after_each_batch(spark, tables, inbox, out):
    data_dir = tables(leads=list(map(lead, "ab")))
    for index, expected in enumerate(
        [(2, 1, Decimal("80.0")), (3, 2, Decimal("80.5"))]
    ):
        inbox.deliver(
            "scores", [{"id": index, "lead_id": "a", "score": 80 + index, "tier": "A"}]
        )
        leads.stream_lead_stats(spark, data_dir, out, settings=inbox.settings)
        assert collect_sorted_tuples(
            Warehouse(spark, out).read("dashboard_totals"),
            "total",
            "tier_a",
            "avg_score",
        ) == [expected]


def test_crm_contacts_keeps_best_contact_and_bounds_part_count(
    spark, tables, inbox, out
):
    lead_rows = [
        lead("a", email="X@h", first_name=" Ann ", phone="0639981234"),
        lead("b", email="x@h "),
        lead("c"),
    ]
    validations = [
        {"lead_id": lead_id, "deliverable": lead_id != "d"} for lead_id in "abcd"
    ]
    data_dir = tables(
        leads=[*lead_rows, lead("d", email="d@h")], validations=validations
    )
    score_events = [
        *(("b", score, "A") for score in range(MAX_PARTS)),
        ("b", None, "B"),
        ("a", None, "B"),
    ]
    for lead_id, score, tier in [
        *score_events,
        ("a", 99, "C"),
        ("c", 90, "A"),
        ("d", 90, "A"),
    ]:
        inbox.deliver("scores", [{"lead_id": lead_id, "score": score, "tier": tier}])
    contacts_df = leads.stream_crm_contacts(
        spark, data_dir, out, settings=inbox.settings
    )
    assert collect_sorted_tuples(contacts_df) == [
        ("x@h", "Ann", "", "33639981234", "a", None)
    ]
    assert len(Warehouse(spark, out).live_paths("contacts")) <= MAX_PARTS


def test_hourly_volume_counts_late_and_duplicate_rows_once(spark, tables, inbox, out):
    duplicate = submission(1, at(minutes=60, microseconds=-1))
    inbox.deliver(
        "submissions",
        [
            duplicate,
            submission(2, at(minutes=60)),
            submission(3, at(days=9), email="broken"),
        ],
    )
    inbox.deliver("submissions", [duplicate, {"ingest_id": 4, "received_at": at()}])
    volume_df = monitors.stream_intake_volume(
        spark, tables(), out, settings=inbox.settings
    )
    assert collect_sorted_tuples(volume_df) == [
        (at(), 2, 1, 1),
        (at(hours=1), 1, 1, 0),
        (at(days=9), 1, 0, 1),
    ]


def test_late_submission_merges_two_bursts(spark, tables, inbox, out):
    def collect_bursts():
        bursts_df = monitors.stream_submission_bursts(
            spark, tables(), out, settings=inbox.settings
        )
        return [row[1:] for row in collect_sorted_tuples(bursts_df)]

    times = [
        at(),
        at(minutes=30),
        at(minutes=90),
        at(minutes=90),
        at(minutes=120, microseconds=1),
        at(days=400),
    ]
    inbox.deliver(
        "submissions",
        [
            submission(ingest_id, received_at)
            for ingest_id, received_at in enumerate(times)
        ],
    )
    assert collect_bursts() == [(times[0], times[1], 2), (times[2], times[2], 2)]
    inbox.deliver(
        "submissions",
        [
            submission(9, at(minutes=60), email="ADA@acme.example"),
            submission(5, times[5]),
        ],
    )
    assert collect_bursts() == [(times[0], times[2], 5)]


def test_scoring_lag_handles_reply_arriving_before_submission(
    spark, tables, inbox, out
):
    received_at = at(minutes=9)
    times = [
        at(minutes=19),
        at(minutes=19, microseconds=1),
        at(minutes=9, microseconds=-1),
        at(minutes=11),
    ]
    fetch_times = dict(enumerate(times, 1))
    inbox.deliver(
        "score_replies",
        [
            make_reply(None, fetched_at, ingest_id=ingest_id)
            for ingest_id, fetched_at in fetch_times.items()
        ],
    )
    assert monitors.stream_scoring_lag(
        spark, tables(), out, settings=inbox.settings
    ).isEmpty()
    inbox.deliver(
        "submissions", [submission(ingest_id, received_at) for ingest_id in fetch_times]
    )
    monitors.stream_scoring_lag(spark, tables(), out, settings=inbox.settings)
    inbox.deliver(
        "score_replies",
        [make_reply(None, at(minutes=9, microseconds=1999), ingest_id=4, reply_id=9)],
    )
    lag_df = monitors.stream_scoring_lag(spark, tables(), out, settings=inbox.settings)
    assert collect_sorted_tuples(lag_df.drop("received_at")) == [
        (1, 1, 600_000),
        (2, None, None),
        (3, None, None),
        (4, 9, 1),
    ]


def test_late_update_applies_without_overwriting_newer_values(
    spark, tables, inbox, out
):
    key = {"campaign_id": "c", "lead_id": "a"}
    data_dir = tables(
        campaign_leads=[
            {**key, "status": "pending", "bounce_reason": "old", "replied_at": at()}
        ]
    )
    replied_values = {"status": "replied", "bounce_reason": None}
    newer = write(
        "update", "campaign_leads", replied_values, at(hours=2), write_id=1, **key
    )
    older = write(
        "update",
        "campaign_leads",
        {"status": "sent", "touch_number": 2},
        at(hours=1),
        write_id=2,
        **key,
    )
    invalid = write(
        "update",
        "campaign_leads",
        {"status": "x", "sent_at": "today"},
        at(hours=3),
        write_id=3,
        **key,
    )
    unmatched = write("update", "campaign_leads", {}, write_id=4, campaign_id="c")
    for batch in ([newer, invalid], [older, invalid, unmatched]):
        inbox.deliver("pending_writes", batch)
        members_df = leads.stream_member_updates(
            spark, data_dir, out, settings=inbox.settings
        )
    assert collect_sorted_tuples(members_df) == [(1, 2, "replied", None, at(), None)]
    rejected_df = Warehouse(spark, out).read("refused_member_updates")
    assert collect_sorted_tuples(rejected_df, "write_id", "reason") == [
        (3, "sent_at: wrong_type"),
        (4, "no such row"),
    ]
