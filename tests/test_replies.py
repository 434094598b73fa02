"""Tests for provider reply parsing, caching and latency metrics. Replies are synthetic, many deliberately malformed."""

import math
import random
from datetime import datetime

from leadflow.plans import providers
from leadflow.sources.warehouse import Warehouse
from tests.support import (
    at,
    collect_dicts,
    make_reply,
    make_research_body,
    make_score_body,
    submission,
    collect_sorted_tuples,
    make_verification_body,
)

FAILED_VERDICT = (False, 0, "unknown", True)
FALLBACK_SCORE = (0, "C", 0, 0, 0, "Scoring failed", "", True, True)


def test_parses_verification_replies(spark, tables):
    expected = {
        make_verification_body(70): (True, 70, "valid", False),
        make_verification_body(69): (False, 69, "valid", False),
        make_verification_body(69.5): (False, 70, "valid", False),
        make_verification_body(-2.5): (False, -3, "valid", False),
        make_verification_body(2**31): (True, None, "valid", False),
        make_verification_body(90, status="invalid"): (True, 90, "invalid", False),
        make_verification_body(90, status=None): (True, 90, None, False),
        make_verification_body(90, status=3): (True, 90, None, False),
        '{"data": {"score": 7e1}}': (True, 70, "unknown", False),
        '{"data": {"score": 1e999}}': (True, None, "unknown", False),
        '{"data": {"score": 69.99999999999999999999}}': (False, 70, "unknown", False),
        '{"data": {"score": 1, "score": 99}}': (True, 99, "unknown", False),
        '{"data": {"status": "valid", "Score": 99}}': (False, 0, "valid", False),
        '{"data": {}}': (False, 0, "unknown", False),
        make_verification_body(None): FAILED_VERDICT,
        make_verification_body("90"): FAILED_VERDICT,
        make_verification_body(True): FAILED_VERDICT,
        make_verification_body() + "!": FAILED_VERDICT,
        '{"data": null}': FAILED_VERDICT,
        '{"data": [{"score": 90}]}': FAILED_VERDICT,
        '{"Data": {"score": 90}}': FAILED_VERDICT,
        "bad gateway": FAILED_VERDICT,
        None: FAILED_VERDICT,
    }
    data_dir = tables(
        verify_replies=[
            make_reply(body, email=f"{index:02}") for index, body in enumerate(expected)
        ]
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(providers.email_verdicts(spark, data_dir))
    ] == list(expected.values())


def test_uses_latest_reply_even_if_it_failed(spark, tables):
    replies = [
        make_reply(None, at(hours=2), email="late failure"),
        make_reply(make_verification_body(), at(hours=1), email="late failure"),
        make_reply(make_verification_body(10), email="tie"),
        make_reply(make_verification_body(80), email="tie"),
    ]
    verdicts_df = providers.email_verdicts(spark, tables(verify_replies=replies))
    assert collect_sorted_tuples(verdicts_df, "email", "deliverable") == [
        ("late failure", False),
        ("tie", True),
    ]


def test_parses_enrichment_replies(spark, tables):
    expected = {
        make_research_body(" é\n😀" * 500): ("ok", " é\n😀" * 500),
        make_research_body(""): ("ok", ""),
        make_research_body(None): ("no_text", None),
        make_research_body(["text"]): ("no_text", None),
        '{"choices": []}': ("failed", ""),
        '{"choices": [{"message": {}}, {"message": {"content": "second"}}]}': (
            "failed",
            "",
        ),
        '{"choices": {"0": {"message": {"content": "x"}}}}': ("failed", ""),
        '{"choices": [{"message": [{"content": "x"}]}]}': ("failed", ""),
        f"[{make_research_body()}]": ("failed", ""),
        None: ("failed", ""),
    }
    data_dir = tables(
        enrich_replies=[
            make_reply(body, company=f"{index:02}")
            for index, body in enumerate(expected)
        ]
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(providers.parse_enrichment(spark, data_dir))
    ] == list(expected.values())


def test_parses_score_replies(spark, tables):
    def expected_row(
        score=85, tier="A", fit_score=80, rationale="Fits.", storable=True
    ):
        return score, tier, fit_score, 70, 60, rationale, "Anvils.", False, storable

    expected = {
        make_score_body(): expected_row(),
        make_score_body(score=10): expected_row(10),
        make_score_body(score="+085"): expected_row(85),
        make_score_body(score=85.5): expected_row(86),
        make_score_body(score=100.4): expected_row(100),
        make_score_body(score=None, tier=None, rationale=None): expected_row(
            None, None, rationale=None
        ),
        make_score_body(fit_score=-500): expected_row(fit_score=-500),
        make_score_body(score=1)[:-1] + ', "score": 2}': expected_row(2),
        make_score_body(score=101): expected_row(101, storable=False),
        make_score_body(score=-1, tier=None): expected_row(-1, None, storable=False),
        make_score_body(score=None, tier="a"): expected_row(None, "a", storable=False),
        make_score_body(score="85.0"): expected_row(None, storable=False),
        make_score_body(score="85\n"): expected_row(None, storable=False),
        make_score_body(score=True): expected_row(None, storable=False),
        make_score_body(fit_score=2**31): expected_row(fit_score=None, storable=False),
        make_score_body(fit_score=str(2**31)): expected_row(
            fit_score=None, storable=False
        ),
        make_score_body(rationale={"a": 1}): expected_row(
            rationale=None, storable=False
        ),
        make_score_body(extra=1): FALLBACK_SCORE,
        make_score_body().replace('"score"', '"Score"'): FALLBACK_SCORE,
        make_score_body() + " Thanks.": FALLBACK_SCORE,
        f"```json\n{make_score_body()}\n```": FALLBACK_SCORE,
        f"[{make_score_body()}]": FALLBACK_SCORE,
        '{"score": 85}': FALLBACK_SCORE,
        None: FALLBACK_SCORE,
    }
    data_dir = tables(
        score_replies=[
            make_reply(body, ingest_id=index) for index, body in enumerate(expected)
        ]
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(providers.parse_scores(spark, data_dir))
    ] == list(expected.values())


def test_requests_are_deduplicated_and_limited_to_eligible_leads(spark, tables):
    company = "100% {company} %s"
    data_dir = tables(
        submissions=[
            submission(1, company=company, sector=None),
            submission(2, company=company),
            submission(3, company="Silent"),
            submission(4, email="low@x.example", company="Never"),
            submission(5, at(hours=2), email="new@x.example"),
            submission(6, at(hours=1), email="new@X.example"),
            submission(7, email="down@x.example"),
        ],
        verify_replies=[
            make_reply(make_verification_body(), email="ada@acme.example"),
            make_reply(make_verification_body(5), email="low@x.example"),
            make_reply(None, email="down@x.example"),
        ],
        enrich_replies=[
            make_reply(make_research_body("😀" * 601), company=company),
            make_reply(make_research_body(None), company="Silent"),
        ],
    )
    assert collect_sorted_tuples(providers.verification_requests(spark, data_dir)) == [
        ("down@x.example", "failed", 1, at()),
        ("new@x.example", "no_reply", 2, at(hours=1)),
    ]
    enrichment_rows = collect_sorted_tuples(
        providers.enrichment_requests(spark, data_dir)
    )
    assert [row[:3] for row in enrichment_rows] == [
        (company, 2, 600),
        ("Silent", 1, 600),
    ]
    assert company in enrichment_rows[0][3]
    scoring_rows = collect_dicts(
        providers.scoring_requests(spark, data_dir).orderBy("ingest_id")
    )
    assert [(row["sector"], row["context"]) for row in scoring_rows] == [
        ("None", "😀" * 600),
        ("", "😀" * 600),
    ]
    request = scoring_rows[0]
    assert all(
        request[name] in request["prompt"]
        for name in ("full_name", "role", "company", "sector", "context")
    )


def test_reply_cache_merge_is_idempotent(spark, small_dir, out):
    merged = collect_sorted_tuples(providers.merge_reply_cache(spark, small_dir, out))
    assert {row[-1] for row in merged} == {"kept", "inserted", "updated"}
    remerged = collect_sorted_tuples(
        providers.merge_reply_cache(spark, small_dir, out, since=datetime(2000, 1, 1))
    )
    assert remerged == [(*row[:-1], "kept") for row in merged]
    assert Warehouse(spark, out).read("reply_cache").count() == len(merged)


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    rng = random.Random(3)
    daily_latencies = [
        [int(rng.lognormvariate(8, 1)) for _ in range(size)]
        for size in (1, 2, 37, 150_000)
    ]
    replies = [
        make_reply(None, at(days=day), email="e", latency_ms=ms)
        for day, latencies_ms in enumerate(daily_latencies)
        for ms in latencies_ms
    ]
    data_dir = tables(
        verify_replies=[*replies, make_reply(None, email="e")],
        enrich_replies=[make_reply(None, company="c")],
    )
    result = collect_sorted_tuples(providers.approx_provider_latency(spark, data_dir))
    for (provider, _, calls, *estimates), latencies in zip(
        result, map(sorted, daily_latencies), strict=True
    ):
        assert (provider, calls) == ("verify", len(latencies))
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            tolerance = 0.001 * calls + 1
            min_rank = max(math.ceil(quantile * calls - tolerance), 1)
            max_rank = math.floor(quantile * calls + tolerance)
            assert estimate in latencies[min_rank - 1 : max_rank]
