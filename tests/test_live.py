"""Test jobs that call providers. All providers, URLs and API keys are fake, and no network requests are made."""

import io
import json
import time
import uuid
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from urllib import request
from urllib.error import HTTPError

import pytest

from leadflow.functions.times import utc_now
from leadflow.operators.lookup import call_provider
from leadflow.plans import flows, live
from leadflow.sources import providers
from leadflow.sources.providers import Provider
from leadflow.sources.warehouse import Warehouse
from leadflow.streaming.leads import stream_qualify_live
from leadflow.streaming.runner import StreamSettings
from tests.support import (
    at,
    lead,
    make_research_body,
    make_score_body,
    stopping_before_commit,
    submission,
    collect_sorted_tuples,
    make_verification_body,
)


class ProviderCallRecorder:
    """Build stub providers that return responses from a dict, raise on unknown keys and record each call in a file."""

    def __init__(self, folder):
        self.folder = folder

    def provider(self, key_column, responses):
        folder = self.folder

        def call(row):
            (folder / uuid.uuid4().hex).write_text(
                json.dumps([row[key_column], row.get("prompt")])
            )
            return responses[row[key_column]]

        return Provider(call, workers=2)

    def requests(self):
        return [json.loads(file.read_text()) for file in self.folder.iterdir()]

    def calls(self):
        return Counter(key for key, _ in self.requests())


@pytest.fixture
def recorder(tmp_path_factory):
    return ProviderCallRecorder(tmp_path_factory.mktemp("calls"))


def test_lookup_requests_each_key_once_and_records_failures(
    spark, tables, out, recorder
):
    data_dir = tables(
        leads=[
            lead(str(n), email=email)
            for n, email in enumerate(["a", "a", "A", "", "no text", None])
        ]
    )
    provider = recorder.provider("email", {"a": "é", "": "", "no text": 5})
    for _ in range(2):
        result_df = live.batch_lookup(spark, data_dir, out, provider=provider)
        responses = collect_sorted_tuples(result_df.drop("error"))
        assert responses == [
            ("", "", False),
            ("A", None, True),
            ("a", "é", False),
            ("no text", None, True),
        ]
    assert collect_sorted_tuples(result_df.filter("request_key = 'A'"), "error") == [
        ("KeyError('A')",)
    ]
    assert set(recorder.calls().values()) == {1}


def test_interrupted_lookup_retries_only_uncommitted_batch(
    spark, tables, out, recorder
):
    keys = [str(n) for n in range(50)]
    data_dir = tables(leads=[lead(key, email=key) for key in keys])
    provider = replace(
        recorder.provider("email", dict.fromkeys(keys, "ok")), calls_per_wave=2
    )
    with stopping_before_commit(13):
        live.batch_lookup(spark, data_dir, out, provider=provider)
    committed_keys = {
        key
        for key, in collect_sorted_tuples(
            Warehouse(spark, out).read("email_lookups"), "email"
        )
    }
    assert committed_keys and live.batch_lookup(
        spark, data_dir, out, provider=provider
    ).count() == len(keys)
    assert recorder.calls() == {key: 1 if key in committed_keys else 2 for key in keys}


def test_call_provider_enforces_timeout_and_request_delay(spark):
    def call(row):
        time.sleep(3 if row["id"] == 1 else 0)
        if row["id"] == 2:
            raise HTTPError(
                "https://provider.example", 429, "Too Many Requests", None, None
            )
        return "ok"

    responses = call_provider(
        spark.range(4), "id", Provider(call, timeout=0.5, pause=0.2, workers=1)
    ).collect()
    outcomes = {
        row.id: (row.http_status, row.body, row.error is not None) for row in responses
    }
    assert outcomes == {
        0: (200, "ok", False),
        1: (None, None, True),
        2: (429, None, True),
        3: (200, "ok", False),
    }
    assert 500 <= max(row.latency_ms for row in responses) < 10_000
    assert all(
        b.fetched_at - a.fetched_at >= timedelta(seconds=0.2)
        for a, b in zip(responses, responses[1:])
    )


@pytest.mark.parametrize("slots", [1, 3])
def test_timed_out_calls_count_toward_concurrency_limit(spark, tmp_path, slots):
    def call(row):
        start_time = time.time()
        time.sleep(0.4)
        (tmp_path / str(row["id"])).write_text(json.dumps([start_time, time.time()]))

    responses = call_provider(
        spark.range(8), "id", Provider(call, timeout=0.1, workers=1, slots=slots)
    ).collect()
    intervals = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert len(intervals) == 8 and all(row.error for row in responses)
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= slots
    )


def test_unresponsive_provider_is_not_called_again(spark):
    responses_df = call_provider(
        spark.range(50),
        "id",
        Provider(lambda row: time.sleep(5), timeout=0.05, workers=1),
    )
    assert sum("not sent" in row.error for row in responses_df.collect()) == 49


@pytest.mark.parametrize(
    ("job", "last_commit"), [(live.qualify_leads_live, 4), (stream_qualify_live, 5)]
)
def test_live_qualification_reuses_cached_responses_after_restart(
    spark, tables, out, recorder, job, last_commit
):
    rejected = submission(4, email="low@x.example", company="Never")
    rows = [submission(1), submission(2), submission(3, company="Silent"), rejected]
    data_dir = tables(submissions=[*rows, submission(5, email="broken")])
    job_kwargs = {
        "verifier": recorder.provider(
            "email",
            {
                "ada@acme.example": make_verification_body(),
                "low@x.example": make_verification_body(1),
            },
        ),
        "researcher": recorder.provider(
            "company",
            {"Acme": make_research_body("Anvils"), "Silent": make_research_body(None)},
        ),
        "scorer": recorder.provider(
            "ingest_id", {1: make_score_body(), 2: make_score_body(score=60, tier="B")}
        ),
    }
    with stopping_before_commit(last_commit):
        job(spark, data_dir, out, **job_kwargs)
    assert collect_sorted_tuples(
        job(spark, data_dir, out, **job_kwargs), "ingest_id", "status", "score"
    ) == [
        (1, "processed", 85),
        (2, "processed", 60),
        (3, "processed", 0),
        (4, "rejected", None),
        (5, "quarantined", None),
    ]
    assert recorder.calls() == dict.fromkeys(
        ["ada@acme.example", "low@x.example", "Acme", "Silent", 1, 2], 1
    )
    assert all(
        "Anvils" in prompt for key, prompt in recorder.requests() if key in (1, 2)
    )
    assert Warehouse(spark, out).read("leads").count() == 3


def test_dead_letter_replay_recovers_leads_after_provider_outage(
    spark, tables, out, recorder
):
    data_dir = tables(submissions=[submission(1), submission(2, email="low@x.example")])
    job_kwargs = {
        "researcher": recorder.provider("company", {"Acme": make_research_body()}),
        "scorer": recorder.provider("ingest_id", {1: make_score_body()}),
    }
    degraded_verifier = recorder.provider(
        "email", {"low@x.example": make_verification_body(1)}
    )
    assert (
        live.qualify_leads_live(
            spark, data_dir, out, verifier=degraded_verifier, **job_kwargs
        )
        .filter("stored")
        .isEmpty()
    )

    recovered_verifier = recorder.provider(
        "email", {"ada@acme.example": make_verification_body()}
    )
    replayed_df = live.replay_dead_letters_live(
        spark, data_dir, out, verifier=recovered_verifier, **job_kwargs
    )
    assert collect_sorted_tuples(replayed_df, "ingest_id", "score", "stored") == [
        (1, 85, True)
    ]
    assert recorder.calls() == {
        "ada@acme.example": 2,
        "low@x.example": 1,
        "Acme": 1,
        1: 1,
    }


def test_company_research_is_appended_once_per_lead(spark, tables, out, recorder):
    companies = {"a": "Acme", "b": "Acme", "c": "Down", "d": None}
    data_dir = tables(
        leads=[lead(key, company=name) for key, name in companies.items()],
        enrichments=[{"lead_id": "a"}],
    )
    responses = {"Acme": make_research_body("Anvils")}
    first_run_df = live.live_company_research(
        spark, data_dir, out, researcher=recorder.provider("company", responses)
    )
    assert collect_sorted_tuples(first_run_df) == [
        ("Acme", 2, "ok", "Anvils"),
        ("Down", 1, "failed", ""),
    ]

    researcher = recorder.provider(
        "company", {**responses, "Down": make_research_body("Back")}
    )
    live.live_company_research(spark, data_dir, out, researcher=researcher)
    enrichments_df = Warehouse(spark, out).read("enrichments")
    descriptions = collect_sorted_tuples(enrichments_df, "lead_id", "company_desc")
    assert descriptions == [
        ("a", None),
        ("a", "Anvils"),
        ("b", "Anvils"),
        ("c", "Back"),
    ]
    assert enrichments_df.select("id").dropna().distinct().count() == 4
    assert recorder.calls() == {"Acme": 1, "Down": 2}

    live.live_company_research(
        spark, data_dir, out, researcher=researcher, reuse_since=utc_now()
    )
    assert Warehouse(spark, out).read("enrichments").count() == 7


def test_rescoring_appends_only_valid_scores(spark, tables, out, recorder):
    enrichments = [{"lead_id": "a", "company_desc": "Anvils"}, {"lead_id": "a"}]
    data_dir = tables(leads=list(map(lead, "abc")), enrichments=enrichments)
    scorer = recorder.provider(
        "lead_id", {"a": make_score_body(), "b": make_score_body(score=101)}
    )
    for _ in range(2):
        result_df = live.live_lead_rescoring(
            spark, data_dir, out, scorer=scorer, model_label="m2"
        )
    assert collect_sorted_tuples(result_df, "lead_id", "score", "stored") == [
        ("a", 85, True),
        ("b", 101, False),
        ("c", 0, False),
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, out).read("scores"), "lead_id", "model_used"
    ) == [("a", "m2")]
    assert [
        "Anvils" in prompt for key, prompt in recorder.requests() if key == "a"
    ] == [True]


def test_new_model_or_newer_research_triggers_rescoring(spark, tables, out, recorder):
    data_dir = tables(leads=[lead("a"), lead("b")])

    def rescore(label, score):
        scorer = recorder.provider(
            "lead_id", dict.fromkeys("ab", make_score_body(score=score))
        )
        return collect_sorted_tuples(
            live.live_lead_rescoring(
                spark, data_dir, out, scorer=scorer, model_label=label
            ),
            "score",
        )

    assert [rescore("m1", 81), rescore("m2", 82), rescore("m2", 99)] == [
        [(81,)] * 2,
        [(82,)] * 2,
        [(82,)] * 2,
    ]
    new_enrichments_df = spark.createDataFrame(
        [("b", "News")], "lead_id string, company_desc string"
    )
    Warehouse(spark, out, data_dir).append_numbered("enrichments", new_enrichments_df)
    assert rescore("m2", 83) == [(82,), (83,)] and recorder.calls() == {"a": 2, "b": 3}
    stored_scores = collect_sorted_tuples(
        Warehouse(spark, out).read("scores").filter("lead_id = 'b'"),
        "model_used",
        "score",
    )
    assert stored_scores == [("m1", 81), ("m2", 82), ("m2", 83)]


def test_stream_qualifies_json_lines_incrementally(
    spark, tables, out, tmp_path, recorder
):
    def make_json_line(ingest_id, **fields):
        return json.dumps(
            {
                **submission(ingest_id, **fields),
                "received_at": "2025-12-01T00:00:00.000007",
            }
        )

    job_kwargs = {
        "verifier": recorder.provider(
            "email", {"ada@acme.example": make_verification_body()}
        ),
        "researcher": recorder.provider("company", {"Acme": make_research_body()}),
        "scorer": recorder.provider("ingest_id", {1: make_score_body()}),
        "settings": StreamSettings(source_dir=str(tmp_path)),
    }
    (tmp_path / "submissions").mkdir()
    (tmp_path / "submissions" / "a.jsonl").write_text(
        "\n".join(
            [
                make_json_line(1),
                make_json_line(2, company="Down"),
                make_json_line(3, email="x"),
            ]
        )
    )
    with stopping_before_commit(4):
        stream_qualify_live(spark, tables(), out, **job_kwargs)
    (tmp_path / "submissions" / "b.jsonl").write_text(
        "\n".join(
            [make_json_line(1), '{"cut', "", "{}", make_json_line(4, company="Down")]
        )
    )
    outcomes_df = stream_qualify_live(spark, tables(), out, **job_kwargs)

    assert collect_sorted_tuples(
        outcomes_df, "ingest_id", "score", "scoring_calls"
    ) == [(1, 85, 1), (2, 0, 1), (3, None, 0), (4, 0, 1)]
    assert set(collect_sorted_tuples(outcomes_df, "received_at")) == {
        (at(microseconds=7),)
    }
    assert recorder.calls() == {
        "ada@acme.example": 1,
        "Acme": 1,
        "Down": 2,
        1: 1,
        2: 1,
        4: 1,
    }
    assert collect_sorted_tuples(
        Warehouse(spark, out).read("unreadable_lines"), "line_text"
    ) == [('{"cut',), ("{}",)]


def test_csv_to_crm_is_idempotent(spark, tables, out, tmp_path, recorder):
    lines = [
        "full_name,email,company,role,sector,source",
        *["Ada,ada@acme.example,Acme,CTO,,"] * 2,
        "too,short",
    ]
    (tmp_path / "fair.csv").write_text("\n".join(lines))
    data_dir = tables(
        submissions=[submission(1, email="not-from-a-list@x.example")],
        leads=[lead("old", email="old@x.example")],
        scores=[{"lead_id": "old", "score": 60, "tier": "B"}],
        validations=[{"lead_id": "old", "deliverable": True}],
    )
    job_kwargs = {
        "verifier": recorder.provider(
            "email", {"ada@acme.example": make_verification_body()}
        ),
        "researcher": recorder.provider("company", {}),
        "scorer": recorder.provider("role", {"CTO": make_score_body()}),
    }
    for _ in range(2):
        contacts_df = flows.csv_to_crm(
            spark, data_dir, out, source=str(tmp_path / "fair.csv"), **job_kwargs
        )
    expected = [("ada@acme.example", 85, True, 2), ("old@x.example", 60, False, 0)]
    assert (
        collect_sorted_tuples(contacts_df, "EMAIL", "score", "is_new", "new_leads")
        == expected
    )
    assert recorder.calls() == {"ada@acme.example": 1, "Acme": 1, "CTO": 2}
    assert collect_sorted_tuples(
        Warehouse(spark, out).read("list_outcomes"), "line_no", "stored"
    ) == [(2, True), (3, True)]
    assert collect_sorted_tuples(
        Warehouse(spark, out).read("csv_quarantine"), "line_no", "line_text"
    ) == [(4, "too,short")]
    assert Warehouse(spark, data_dir).last_run == 0


def test_http_providers_build_expected_requests(monkeypatch):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append((http_request, timeout))
        return io.BytesIO(make_research_body("text").encode())

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    verifier = providers.http_verifier("https://verify.example/v1", {"key": "made-up"})
    row = {"email": "a+b@h", "prompt": "Who?", "max_tokens": 9}
    verifier.call(row)
    researcher = providers.http_researcher(
        "https://chat.example", "m", {"Authorization": "made-up"}
    )
    assert researcher.call(row) == make_research_body("text")
    assert providers.http_scorer("https://chat.example", "m").call(row) == "text"

    (verify_request, verify_timeout), (research_request, research_timeout), _ = (
        sent_requests
    )
    assert (
        verify_request.full_url
        == "https://verify.example/v1?key=made-up&email=a%2Bb%40h"
    )
    assert (verify_timeout, verifier.pause, research_timeout) == (10, 0.3, 15)
    assert research_request.get_header("Authorization") == "made-up"
    message = {"role": "user", "content": "Who?"}
    assert json.loads(research_request.data) == {
        "model": "m",
        "max_tokens": 9,
        "messages": [message],
    }
