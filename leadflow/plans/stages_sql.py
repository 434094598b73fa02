"""DuckDB SQL equivalents of the individual pipeline stages."""

from leadflow.plans.crm_sql import (
    CLEANED_CTE,
    COMBINATIONS_CTE,
    CRM_CONTACTS_SQL,
    phone_columns,
    best_per_email_sql,
)
from leadflow.plans.intake_sql import ACCEPTED_CTE, DIRECT_ACCEPTED_CTE, INGEST_JSON_SQL
from leadflow.plans.providers_sql import (
    ASSESSMENTS_CTE,
    DELIVERABLE_CTE,
    RESEARCH_CTE,
    VERDICTS_CTE,
)
from leadflow.plans.qualification_sql import QUALIFY_LEADS_SQL, RESULTS_CTE
from leadflow.plans.reports_sql import LEAD_STATS_SQL

_LEAD_FIELDS = "full_name, email, company, role, sector, source"
_CANDIDATES_CTE = f"""{COMBINATIONS_CTE},
candidates AS (SELECT DISTINCT lead_id, "EMAIL", "PRENOM", "NOM", "SMS" FROM combinations)"""


def _null_columns(*columns: str) -> str:
    return ", ".join(f"CAST(NULL AS VARCHAR) AS {column}" for column in columns)


TABLE_SCAN_SQL = "SELECT * FROM leads"

APPLY_LEAD_DEFAULTS_SQL = (
    f"WITH {DIRECT_ACCEPTED_CTE} SELECT ingest_id, {_LEAD_FIELDS} FROM accepted"
)

INTAKE_RECEIPTS_SQL = f"""
SELECT ingest_id, status, message, {_null_columns("lead_id")} FROM ({INGEST_JSON_SQL}) WHERE status = 'accepted'"""

CAPTURE_RAW_DATA_SQL = f"WITH {ACCEPTED_CTE} SELECT ingest_id, raw_data FROM accepted"

ATTACH_VERIFICATION_SQL = f"""
WITH {ACCEPTED_CTE}, {VERDICTS_CTE}
SELECT email, ingest_id, coalesce(deliverable, false) AS deliverable, hunter_score, status AS email_status,
    failed AS verify_failed
FROM accepted LEFT JOIN verdicts USING (email)"""

DELIVERABILITY_GATE_SQL = (
    f"WITH {DELIVERABLE_CTE} SELECT ingest_id, {_LEAD_FIELDS} FROM gated"
)

ATTACH_ENRICHMENT_SQL = f"""
WITH {DELIVERABLE_CTE}, {RESEARCH_CTE}
SELECT company, ingest_id, coalesce(outcome, 'no_reply') AS research_outcome,
    if(outcome IS NULL, '', content) AS company_desc, raw_response
FROM gated LEFT JOIN research USING (company)"""

ATTACH_SCORING_SQL = f"""
WITH {DELIVERABLE_CTE}, {ASSESSMENTS_CTE}
SELECT ingest_id, score, tier, fit_score, intent_score, timing_score, rationale, personalization_hook,
    fallback, storable
FROM gated LEFT JOIN assessments USING (ingest_id)"""

LEAD_OUTCOMES_SQL = f"SELECT * FROM ({QUALIFY_LEADS_SQL}) WHERE status <> 'quarantined'"

APPEND_LEADS_SQL = f"""
WITH {RESULTS_CTE}
SELECT lead_id, full_name, {_null_columns("first_name", "last_name")}, email, {_null_columns("phone", "linkedin_url")}, company, role,
    {_null_columns("seniority")}, sector, {_null_columns("company_size", "location")}, source, raw_data
FROM results WHERE stored"""

APPEND_SCORES_SQL = f"""
WITH {RESULTS_CTE}
SELECT lead_id, score, tier, fit_score, intent_score, timing_score, rationale, personalization_hook,
    'lead-scorer' AS model_used
FROM results WHERE stored"""

APPEND_VALIDATIONS_SQL = f"""
WITH {RESULTS_CTE}
SELECT lead_id, email_status, hunter_score, CAST(NULL AS DECIMAL(4, 2)) AS mbv_score, false AS is_catch_all,
    false AS mx_found, true AS deliverable
FROM results WHERE stored"""

APPEND_ENRICHMENTS_SQL = f"""
WITH {RESULTS_CTE}
SELECT lead_id, 'company-research' AS provider, company_desc, {_null_columns("recent_news", "tech_stack", "funding_info")},
    CAST(NULL AS INT) AS employee_count, {_null_columns("revenue_range")}, raw_response
FROM results WHERE stored"""

FILTER_TIERS_SQL = "SELECT * FROM scores WHERE tier IN ('A', 'B')"

FILTER_DELIVERABLE_SQL = "SELECT * FROM validations WHERE deliverable"

NORMALIZE_EMAILS_SQL = f"WITH {CLEANED_CTE} SELECT lead_id, email FROM cleaned"

NORMALIZE_NAMES_SQL = (
    f"WITH {CLEANED_CTE} SELECT lead_id, first_name, last_name FROM cleaned"
)

NORMALIZE_PHONES_SQL = f"WITH {CLEANED_CTE} SELECT lead_id, phone FROM cleaned"

CONTACT_COLUMNS_SQL = f'WITH {_CANDIDATES_CTE} SELECT * EXCLUDE ("SMS") FROM candidates'

FILTER_CONTACT_EMAILS_SQL = f"""{CONTACT_COLUMNS_SQL} WHERE contains("EMAIL", '@')"""

ANY_VALID_PHONE_SQL = f"""WITH {COMBINATIONS_CTE} SELECT count(*) > 0 AS any_phone FROM combinations WHERE "SMS" <> ''"""

PHONE_CHANNELS_SQL = f"""
WITH {_CANDIDATES_CTE} SELECT lead_id, "EMAIL", "PRENOM", "NOM", {phone_columns("candidates")} FROM candidates AS shown"""

DEDUP_CONTACTS_SQL = f'WITH {COMBINATIONS_CTE} SELECT "EMAIL", lead_id, score FROM {best_per_email_sql("combinations")}'

ORDER_FOR_EXPORT_SQL = f"""
WITH {COMBINATIONS_CTE}
SELECT lead_id, first(score ORDER BY score DESC NULLS FIRST) AS score FROM combinations GROUP BY lead_id"""

EXPORT_COUNT_SQL = f"SELECT count(*) AS contacts FROM ({CRM_CONTACTS_SQL})"

LEADS_WITH_SCORES_SQL = (
    "SELECT lead_id, score, tier FROM leads LEFT JOIN scores USING (lead_id)"
)

ORDER_BY_SCORE_SQL = f"{LEADS_WITH_SCORES_SQL} ORDER BY score DESC NULLS LAST, lead_id"

COUNT_TOTAL_SQL = f"SELECT total FROM ({LEAD_STATS_SQL})"

COUNT_TIERS_SQL = f"SELECT tier_a, tier_b FROM ({LEAD_STATS_SQL})"

AVERAGE_SCORE_SQL = f"SELECT avg_score FROM ({LEAD_STATS_SQL})"
