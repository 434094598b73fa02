"""DuckDB SQL equivalents of the qualification jobs."""

from leadflow.functions.text_sql import name_based_uuid
from leadflow.plans.intake_sql import ACCEPTED_CTE, DIRECT_ACCEPTED_CTE
from leadflow.plans.providers_sql import ASSESSMENTS_CTE, RESEARCH_CTE, VERDICTS_CTE

_QUALIFICATION_CTE = f"""{VERDICTS_CTE}, {RESEARCH_CTE}, {ASSESSMENTS_CTE},
processed AS (
    SELECT accepted.ingest_id, coalesce(research.outcome, 'no_reply') AS research_outcome,
        if(research.outcome IS NULL, '', content) AS company_desc, raw_response,
        CASE WHEN research.outcome = 'no_text' THEN 'no_research_text'
            WHEN fallback IS NULL THEN 'no_reply' WHEN fallback THEN 'failed' END AS fallback_cause,
        fallback_cause IS NOT NULL AS fell_back,
        if(fell_back, 0, a.score) AS score, if(fell_back, 'C', tier) AS tier, if(fell_back, 0, fit_score) AS fit_score,
        if(fell_back, 0, intent_score) AS intent_score, if(fell_back, 0, timing_score) AS timing_score,
        if(fell_back, 'Scoring failed', rationale) AS rationale,
        if(fell_back, '', personalization_hook) AS personalization_hook,
        (fell_back OR storable) AND full_name IS NOT NULL
            AND greatest(length(full_name), length(accepted.email), length(accepted.company), length(role)) <= 255
            AND greatest(length(sector), length(source), 0) <= 100 AS fits
    FROM accepted JOIN verdicts USING (email)
        LEFT JOIN research USING (company) LEFT JOIN assessments a USING (ingest_id)
    WHERE deliverable),
results AS (
    SELECT ingest_id, payloads.received_at, accepted.* EXCLUDE (ingest_id, received_at),
        processed.* EXCLUDE (ingest_id), verdicts.status[1:50] AS email_status, hunter_score, catch_all,
        failed AS verify_failed,
        CASE WHEN raw_data IS NULL THEN 'quarantined' WHEN deliverable THEN 'processed' ELSE 'rejected' END AS status,
        if(raw_data IS NOT NULL AND deliverable IS NOT true, 'email_invalid', NULL) AS reason,
        coalesce(fits, false) AS stored, if(fits, {name_based_uuid("submission", "ingest_id")}, NULL) AS lead_id
    FROM payloads LEFT JOIN accepted USING (ingest_id) LEFT JOIN processed USING (ingest_id)
        LEFT JOIN verdicts ON verdicts.email = accepted.email)"""

RESULTS_CTE = f"{ACCEPTED_CTE}, {_QUALIFICATION_CTE}"

QUALIFY_LEADS_SQL = f"WITH {RESULTS_CTE} SELECT ingest_id, status, reason, score, tier, stored, lead_id FROM results"

QUALIFY_DIRECT_RECORDS_SQL = f"""
WITH {DIRECT_ACCEPTED_CTE}, {_QUALIFICATION_CTE}
SELECT ingest_id, full_name, email, company, role, sector, source, status, score, tier, stored, raw_data
FROM results WHERE status <> 'quarantined'"""

PERSIST_RESULTS_SQL = f"""
WITH {RESULTS_CTE}
SELECT ingest_id, lead_id, full_name, email, company, role, sector, source, score, tier, fit_score, intent_score,
    timing_score, rationale, personalization_hook, 'lead-scorer' AS model_used, email_status, hunter_score, company_desc
FROM results WHERE stored"""

DEAD_LETTERS_SQL = f"""
WITH {RESULTS_CTE},
refusals AS (
    SELECT ingest_id, string_agg(field || ': ' || fault, ', '
        ORDER BY list_position(['full_name', 'email', 'company', 'role', 'sector', 'source'], field)) AS intake
    FROM faults GROUP BY ingest_id),
stages AS (
    SELECT ingest_id, received_at, intake,
        CASE WHEN verify_failed THEN 'failed'
            WHEN status = 'rejected' AND verify_failed IS NULL THEN 'no_reply' END AS verify,
        nullif(research_outcome, 'ok') AS enrich, fallback_cause AS score,
        CASE WHEN NOT fits THEN 'refused: ' || concat_ws(', ',
            if(length(full_name) > 255, 'full_name', NULL), if(length(email) > 255, 'email', NULL),
            if(length(company) > 255, 'company', NULL), if(length(role) > 255, 'role', NULL),
            if(length(sector) > 100, 'sector', NULL), if(length(source) > 100, 'source', NULL),
            if(fell_back OR storable, NULL, 'assessment')) END AS store
    FROM results LEFT JOIN refusals USING (ingest_id) LEFT JOIN assessments USING (ingest_id))
SELECT ingest_id, stage, received_at, reason
FROM stages UNPIVOT (reason FOR stage IN (intake, verify, enrich, score, store))"""

QUALIFICATION_FUNNEL_SQL = f"""
WITH {RESULTS_CTE}
SELECT CAST(received_at AS DATE) AS day, coalesce(source, '') AS source, count(*) AS received,
    count(*) FILTER (status = 'quarantined') AS quarantined, count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (NOT fits) AS not_stored, count(*) FILTER (fits) AS stored,
    count(*) FILTER (fits AND fell_back) AS fallbacks,
    count(*) FILTER (fits AND tier = 'A') AS tier_a, count(*) FILTER (fits AND tier = 'B') AS tier_b
FROM results GROUP BY 1, 2"""

REJECT_CATCH_ALL_SQL = """
SELECT lead_id, count(*) FILTER (deliverable AND is_catch_all IS NOT true) > 0 AS passes,
    CASE WHEN passes THEN NULL WHEN count(validations.id) = 0 THEN 'not_validated'
        WHEN bool_or(deliverable) THEN 'catch_all' ELSE 'email_invalid' END AS reason
FROM leads LEFT JOIN validations USING (lead_id)
GROUP BY lead_id"""
