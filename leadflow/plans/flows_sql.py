"""DuckDB SQL equivalents of the end-to-end pipelines."""

from leadflow.functions.text_sql import normalize_text_sql
from leadflow.plans.crm_sql import COMBINATIONS_CTE, phone_columns, best_per_email_sql
from leadflow.plans.qualification_sql import RESULTS_CTE

INTAKE_TO_CRM_SQL = f"""
WITH {RESULTS_CTE}, {COMBINATIONS_CTE},
extended AS (
    SELECT lead_id, "EMAIL", "PRENOM", "NOM", "SMS", score, false AS is_new FROM combinations
    UNION ALL
    SELECT lead_id, {normalize_text_sql("email")}, '', '', '', score, true FROM results WHERE stored AND tier IN ('A', 'B'))
SELECT "EMAIL", "PRENOM", "NOM", {phone_columns("extended")}, score, is_new
FROM {best_per_email_sql("extended", "is_new, lead_id")} AS shown"""

INTAKE_TO_CAMPAIGNS_SQL = f"""
WITH {RESULTS_CTE},
trusted AS (
    SELECT lead_id, {normalize_text_sql("email")} AS "EMAIL", sector, score, false AS is_new
    FROM leads JOIN scores USING (lead_id) JOIN validations USING (lead_id)
    WHERE tier IN ('A', 'B') AND deliverable AND is_catch_all IS NOT true
    UNION ALL
    SELECT lead_id, {normalize_text_sql("email")}, sector, score, true
    FROM results WHERE stored AND tier IN ('A', 'B') AND NOT catch_all),
gained AS (
    SELECT "EMAIL", campaign_id, count(DISTINCT lead_id) AS new_members
    FROM trusted JOIN campaigns ON segment = sector ANTI JOIN campaign_leads USING (campaign_id, lead_id)
    WHERE campaigns.status = 'active' AND segment <> ''
    GROUP BY ALL)
SELECT "EMAIL", coalesce(campaign_id, '') AS campaign_id, score, is_new, coalesce(new_members, 0) AS new_members
FROM {best_per_email_sql("trusted", "is_new, lead_id")} LEFT JOIN gained USING ("EMAIL")"""
