"""Parse replies from the three providers: email verdicts, company research and lead assessments.

Each ``parse_*`` function parses every row of a reply log using only its ``body``. The functions named
after their result first deduplicate the log to the latest reply per key, so superseded bodies are never parsed.
"""

from __future__ import annotations

import operator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import strict_json as J
from leadflow.functions.scoring import ASSESSMENT_FIELDS, FALLBACK_ASSESSMENT
from leadflow.functions.times import calendar_day
from leadflow.operators.grouping import last_per_key, union_all
from leadflow.operators.skew import prefilter_by_keys
from leadflow.schema import SCORE_RANGE, TIERS

# Minimum verifier score for an address to count as deliverable.
DEFAULT_DELIVERABILITY_THRESHOLD = 70

# Default status when the verifier does not return one.
UNKNOWN_STATUS = "unknown"

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


class ReplyLogs(NamedTuple):
    """Reply logs, with one field per provider."""

    verify: DataFrame
    enrich: DataFrame
    score: DataFrame

    def about(self, leads: DataFrame) -> ReplyLogs:
        """Prefilter the logs to the keys of a small batch of leads, to avoid shuffling or parsing other replies."""
        return ReplyLogs(
            *(
                prefilter_by_keys(log, leads, key)
                for log, key in zip(self, ("email", "company", "ingest_id"))
            )
        )


def get_latest_replies(replies: DataFrame, *key_cols: str) -> DataFrame:
    """Return the latest reply for each key, even if that reply failed."""
    return last_per_key(
        replies, key_cols, ["fetched_at", "reply_id"], "reply_id", "fetched_at", "body"
    )


def email_verdicts(
    replies: DataFrame, threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD
) -> DataFrame:
    """Return the latest verdict per ``email``; see ``parse_verification``."""
    parsed = parse_verification(get_latest_replies(replies, "email"), threshold)
    return parsed.select("email", "deliverable", "hunter_score", "status", "failed")


def gate_verdicts(
    replies: DataFrame,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    reject_catch_all: bool = False,
) -> DataFrame:
    """Return ``email_verdicts`` with a ``rejection`` reason. Rejected addresses are not ``deliverable``."""
    rejection = F.when(~F.col("deliverable"), "email_invalid").when(
        F.col("catch_all") & reject_catch_all, "catch_all"
    )
    parsed = parse_verification(
        get_latest_replies(replies, "email"), threshold
    ).withColumn("rejection", rejection)
    is_deliverable = F.col("deliverable") & ~(F.col("catch_all") & reject_catch_all)
    return parsed.select(
        "email",
        is_deliverable.alias("deliverable"),
        "hunter_score",
        "status",
        "failed",
        "rejection",
    )


def company_research(replies: DataFrame) -> DataFrame:
    """Return the latest ``outcome``, ``content`` and ``raw_response`` per ``company``; see ``parse_research``."""
    return parse_research(get_latest_replies(replies, "company")).select(
        "company", "outcome", "content", "raw_response"
    )


def lead_assessments(replies: DataFrame, key: str = "ingest_id") -> DataFrame:
    """Return the latest assessment per ``key``; see ``parse_assessment``."""
    return parse_assessment(get_latest_replies(replies, key)).select(
        key, *ASSESSMENT_FIELDS, "fallback", "storable"
    )


def parse_verification(
    replies: DataFrame, threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD
) -> DataFrame:
    """Add the ``deliverable``, ``hunter_score``, ``status``, ``failed`` and ``catch_all`` columns.

    Deliverability depends only on the unrounded score, and a missing score defaults to 0. A reply is marked
    failed unless its ``data`` is an object whose score is numeric or missing. Failed replies are
    undeliverable, with score 0 and status 'unknown'.
    """
    data = F.col("data")
    score, status = data["score"], data["status"]
    failed = data.isNull() | (score.isNotNull() & ~J.is_number(score))
    no_score = failed | score.isNull()
    meets_threshold = F.coalesce(
        J.try_cast_variant(score, "decimal(38,30)") >= threshold,
        J.try_cast_variant(score, "double") >= threshold,
    )
    accept_all = J.is_boolean(data["accept_all"]) & J.try_cast_variant(
        data["accept_all"], "boolean"
    )
    parsed = J.with_json(
        replies,
        "data",
        "body",
        f"struct<data:{J.build_object_schema('score', 'status', 'accept_all')}>",
    )
    return (
        parsed.withColumn("data", F.col("data.data"))
        .withColumns(
            {
                "deliverable": ~no_score & meets_threshold,
                "hunter_score": F.when(no_score, 0).otherwise(J.as_rounded_int(score)),
                "status": F.when(failed | status.isNull(), UNKNOWN_STATUS).otherwise(
                    J.as_string(status)
                ),
                "failed": failed,
                "catch_all": F.coalesce(
                    accept_all | (J.as_string(status) == "accept_all"), F.lit(False)
                ),
            }
        )
        .drop("data")
    )


def parse_research(replies: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``content`` from the message of a reply's first choice.

    The outcome is 'ok' if the message content is a string, 'no_text' (content null) if it is any other
    JSON value, and 'failed' (content '') if the JSON path is missing. ``raw_response`` holds the body for
    storage in a JSON column: unchanged if it is valid JSON, otherwise encoded as a JSON string.
    """
    message = F.col("message")
    return (
        J.with_json(replies, "message", "body", "variant")
        .withColumn(
            "raw_response",
            F.when(message.isNull(), J.to_json_string("body")).otherwise(F.col("body")),
        )
        .withColumn("message", J.get_path(message, "$.choices[0].message.content"))
        .withColumns(
            {
                "outcome": F.when(message.isNull(), "failed")
                .when(J.is_string(message), "ok")
                .otherwise("no_text"),
                "content": F.when(message.isNull(), "").otherwise(J.as_string(message)),
            }
        )
        .drop("message")
    )


def parse_assessment(replies: DataFrame) -> DataFrame:
    """Add the seven assessment fields, ``fallback`` and ``storable``.

    A body that is not a bare JSON object with exactly those seven keys gets the fallback. Otherwise,
    values of the wrong type become null. A type mismatch or a violation of the scores table's constraints
    makes the assessment not storable. The tier is taken from the model and is never recomputed.
    """
    answer = F.col("answer")
    has_exact_keys = F.sort_array(F.map_keys(answer)) == F.lit(
        sorted(ASSESSMENT_FIELDS)
    )
    fallback = answer.isNull()
    parsers = {int: partial(J.as_rounded_int, or_quoted=True), str: J.as_string}
    values = {
        name: F.when(fallback, default).otherwise(parsers[type(default)](answer[name]))
        for name, default in FALLBACK_ASSESSMENT.items()
    }
    has_valid_types = reduce(
        operator.and_,
        (
            F.col(name).isNotNull() | J.is_null(answer[name])
            for name in ASSESSMENT_FIELDS
        ),
    )
    meets_constraints = F.coalesce(
        F.col("score").between(*SCORE_RANGE) & F.col("tier").isin(*TIERS), F.lit(True)
    )
    return (
        J.with_json(replies, "answer", "body")
        .withColumn(
            "answer",
            F.when(
                has_exact_keys,
                F.struct(*(answer[name].alias(name) for name in ASSESSMENT_FIELDS)),
            ),
        )
        .withColumns({**values, "fallback": fallback})
        .withColumn("storable", has_valid_types & meets_constraints)
        .drop("answer")
    )


def provider_health(logs: ReplyLogs) -> DataFrame:
    """Aggregate calls, outages, unusable bodies and mean latency per provider and day, including superseded replies."""
    failure_checks = {
        "verify": (parse_verification(logs.verify), F.col("failed")),
        "enrich": (parse_research(logs.enrich), F.col("outcome") != "ok"),
        "score": (parse_assessment(logs.score), F.col("fallback")),
    }
    calls = [
        _select_call_metrics(name, parsed, "http_status", is_unusable.alias("unusable"))
        for name, (parsed, is_unusable) in failure_checks.items()
    ]
    return (
        union_all(calls)
        .groupBy("provider", "day")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("http_status").isNull()).alias("unanswered"),
            F.count_if(F.col("http_status") != 200).alias("http_errors"),
            F.count_if("unusable").alias("unusable"),
            F.avg("latency_ms").alias("avg_latency_ms"),
        )
    )


def latency_quantiles(logs: ReplyLogs, accuracy: int = 2000) -> DataFrame:
    """Estimate median and tail latency per provider and day, using a mergeable sketch.

    Each estimate is an observed latency with a rank error of at most ``calls / accuracy``.
    """
    quantiles = F.percentile_approx(
        "latency_ms", list(LATENCY_QUANTILES.values()), accuracy
    )
    return (
        union_all(
            [_select_call_metrics(name, log) for name, log in logs._asdict().items()]
        )
        .filter(F.col("latency_ms").isNotNull())
        .groupBy("provider", "day")
        .agg(
            F.count("*").alias("calls"),
            *(quantiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
        )
    )


def cacheable_replies(
    verify_replies: DataFrame, enrich_replies: DataFrame
) -> DataFrame:
    """Union both logs, keyed by ``provider`` and ``request_key``. Scores are lead-specific, so are never cached."""
    logs = {"verify": (verify_replies, "email"), "enrich": (enrich_replies, "company")}
    return union_all(
        [
            log.select(
                F.lit(name).alias("provider"),
                F.col(key).alias("request_key"),
                "reply_id",
                "fetched_at",
                "body",
            )
            for name, (log, key) in logs.items()
        ]
    )


def cache_changes(cache: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the replies to upsert, marked 'inserted' for a new key or 'updated' if newer than the cached reply."""
    key_cols = ["provider", "request_key"]
    version = F.struct("fetched_at", "reply_id")
    cached_version = F.col("cached")
    return (
        get_latest_replies(incoming, *key_cols)
        .join(
            prefilter_by_keys(cache, incoming, key_cols).select(
                *key_cols, version.alias("cached")
            ),
            key_cols,
            "left",
        )
        .filter(cached_version.isNull() | (version > cached_version))
        .withColumn(
            "change_type",
            F.when(cached_version.isNull(), "inserted").otherwise("updated"),
        )
        .drop("cached")
    )


def _select_call_metrics(
    provider: str, log: DataFrame, *columns: Column | str
) -> DataFrame:
    day = calendar_day("fetched_at")
    return log.select(
        F.lit(provider).alias("provider"), day.alias("day"), "latency_ms", *columns
    )
