"""DuckDB SQL equivalents of the provider jobs."""

from string import Formatter

from leadflow.functions.prompts import RESEARCH_TEMPLATE, SCORING_TEMPLATE
from leadflow.functions.text_sql import json_object, json_string
from leadflow.plans.intake_sql import ACCEPTED_CTE

_JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _latest_replies(reply_log: str, key: str) -> str:
    order_by = "fetched_at DESC, reply_id DESC"
    return f"(SELECT * FROM {reply_log} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def _parse_verdicts(reply_log: str) -> str:
    return f"""(
    SELECT *, NOT failed AND score >= 70 AS deliverable, if(failed, 0, TRY_CAST(round(score) AS INT)) AS hunter_score,
        if(failed OR NOT json_exists(doc, '$.data.status'), 'unknown',
            {json_string("doc", "'$.data.status'")}) AS status,
        coalesce(status = 'accept_all' OR CAST(doc -> '$.data.accept_all' AS VARCHAR) = 'true', false) AS catch_all
    FROM (
        SELECT *, coalesce(TRY_CAST(doc ->> '$.data.score' AS DOUBLE), 0) AS score,
            json_type(doc, '$.data') IS DISTINCT FROM 'OBJECT'
                OR coalesce(json_type(doc, '$.data.score'), 'DOUBLE') NOT IN {_JSON_NUMERIC_TYPES} AS failed
        FROM (SELECT *, {json_object("body")} AS doc FROM {reply_log})))"""


def _parse_research(reply_log: str) -> str:
    path = "'$.choices[0].message.content'"
    return f"""(
    SELECT *, CASE WHEN kind IS NULL THEN 'failed' WHEN kind = 'VARCHAR' THEN 'ok' ELSE 'no_text' END AS outcome,
        if(kind IS NULL, '', {json_string("doc", path)}) AS content,
        if(json_valid(body), body, CAST(to_json(body) AS VARCHAR)) AS raw_response
    FROM (SELECT *, json_type(doc, {path}) AS kind FROM (SELECT *, {json_object("body")} AS doc FROM {reply_log})))"""


def _parse_assessments(reply_log: str) -> str:
    def extract_int(name: str) -> str:
        return f"""CASE WHEN fallback THEN 0
            WHEN json_type(doc, '$.{name}') IN {_JSON_NUMERIC_TYPES} OR regexp_full_match(doc ->> '{name}', '[+-]?[0-9]+')
            THEN TRY_CAST(round(TRY_CAST(doc ->> '{name}' AS DOUBLE)) AS INT) END AS {name}"""

    def extract_string(name: str, fallback: str) -> str:
        return f"if(fallback, '{fallback}', {json_string('doc', repr('$.' + name))}) AS {name}"

    return f"""(
    SELECT *, fallback OR (
        coalesce(score BETWEEN 0 AND 100, true) AND coalesce(tier IN ('A', 'B', 'C'), true)
        AND list_count([score, fit_score, intent_score, timing_score])
            + list_count([tier, rationale, personalization_hook])
            + len([kind FOR kind IN json_type(doc, '$.*') IF kind = 'NULL']) = 7) AS storable
    FROM (
        SELECT *, {extract_int("score")}, {extract_string("tier", "C")}, {extract_int("fit_score")}, {extract_int("intent_score")},
            {extract_int("timing_score")}, {extract_string("rationale", "Scoring failed")}, {extract_string("personalization_hook", "")}
        FROM (
            SELECT *, list_sort(json_keys(doc)) IS DISTINCT FROM list_sort([
                'score', 'tier', 'fit_score', 'intent_score', 'timing_score', 'rationale', 'personalization_hook'
                ]) AS fallback
            FROM (SELECT *, {json_object("body")} AS doc FROM {reply_log}))))"""


def _template_to_sql(template: str) -> str:
    parts = [
        (literal.replace("'", "''"), name)
        for literal, name, _, _ in Formatter().parse(template)
    ]
    return " || ".join(
        f"'{literal}'" + (f" || {name}" if name else "") for literal, name in parts
    )


VERDICTS_CTE = (
    f"verdicts AS {_parse_verdicts(_latest_replies('verify_replies', 'email'))}"
)
RESEARCH_CTE = (
    f"research AS {_parse_research(_latest_replies('enrich_replies', 'company'))}"
)
ASSESSMENTS_CTE = f"assessments AS {_parse_assessments(_latest_replies('score_replies', 'ingest_id'))}"

DELIVERABLE_CTE = f"""{ACCEPTED_CTE}, {VERDICTS_CTE},
gated AS (SELECT accepted.* FROM accepted JOIN verdicts USING (email) WHERE deliverable)"""

EMAIL_VERDICTS_SQL = f"WITH {VERDICTS_CTE} SELECT email, deliverable, hunter_score, status, failed FROM verdicts"

PARSE_ENRICHMENT_SQL = (
    f"WITH {RESEARCH_CTE} SELECT company, outcome, content FROM research"
)

PARSE_SCORES_SQL = f"""
WITH {ASSESSMENTS_CTE}
SELECT ingest_id, score, tier, fit_score, intent_score, timing_score, rationale, personalization_hook,
    fallback, storable
FROM assessments"""

VERIFICATION_REQUESTS_SQL = f"""
WITH {ACCEPTED_CTE}, {VERDICTS_CTE}
SELECT email, if(failed, 'failed', 'no_reply') AS cause, count(*) AS waiting, min(received_at) AS first_received_at
FROM accepted LEFT JOIN verdicts USING (email)
WHERE failed IS NOT false
GROUP BY ALL"""

ENRICHMENT_REQUESTS_SQL = f"""
WITH {DELIVERABLE_CTE}
SELECT company, count(*) AS lead_count, 600 AS max_tokens, {_template_to_sql(RESEARCH_TEMPLATE)} AS prompt
FROM gated GROUP BY company"""

SCORING_REQUESTS_SQL = f"""
WITH {DELIVERABLE_CTE}, {RESEARCH_CTE}
SELECT *, 400 AS max_tokens, {_template_to_sql(SCORING_TEMPLATE)} AS prompt
FROM (
    SELECT ingest_id, full_name, role, company, coalesce(sector, 'None') AS sector,
        left(coalesce(content, ''), 600) AS context
    FROM gated LEFT JOIN research USING (company)
    WHERE outcome IS DISTINCT FROM 'no_text')"""

MERGE_REPLY_CACHE_SQL = """
WITH replies AS (
    SELECT 'verify' AS provider, email AS request_key, reply_id, fetched_at, body FROM verify_replies
    UNION ALL
    SELECT 'enrich', company, reply_id, fetched_at, body FROM enrich_replies)
SELECT *, CASE
    WHEN fetched_at < TIMESTAMP '2025-12-16' THEN 'kept'
    WHEN min(fetched_at) OVER (PARTITION BY provider, request_key) < TIMESTAMP '2025-12-16' THEN 'updated'
    ELSE 'inserted' END AS change_type
FROM replies
QUALIFY row_number() OVER (PARTITION BY provider, request_key ORDER BY fetched_at DESC, reply_id DESC) = 1"""

PROVIDER_HEALTH_SQL = f"""
SELECT provider, CAST(fetched_at AS DATE) AS day, count(*) AS calls,
    count(*) FILTER (http_status IS NULL) AS unanswered, count(*) FILTER (http_status <> 200) AS http_errors,
    count(*) FILTER (bad) AS unusable, avg(latency_ms) AS avg_latency_ms
FROM (
    SELECT 'verify' AS provider, fetched_at, http_status, latency_ms, failed AS bad FROM {_parse_verdicts("verify_replies")}
    UNION ALL
    SELECT 'enrich', fetched_at, http_status, latency_ms, outcome <> 'ok' FROM {_parse_research("enrich_replies")}
    UNION ALL
    SELECT 'score', fetched_at, http_status, latency_ms, fallback FROM {_parse_assessments("score_replies")})
GROUP BY ALL"""
