"""DuckDB SQL equivalents of the CRM jobs."""

from leadflow.functions.text_sql import normalize_text_sql, strip_sql

CLEANED_CTE = rf"""cleaned AS (
    SELECT lead_id, {normalize_text_sql("email")} AS email, coalesce({strip_sql("first_name")}, '') AS first_name,
        upper(replace(coalesce({strip_sql("last_name")}, ''), 'ß', 'SS')) AS last_name,
        CASE WHEN digits LIKE '0_________' THEN '33' || digits[2:]
            WHEN digits LIKE '33%' THEN digits ELSE '' END AS phone
    FROM (SELECT *, regexp_replace(phone, '\P{{Nd}}', '', 'g') AS digits FROM leads))"""

COMBINATIONS_CTE = f"""{CLEANED_CTE},
combinations AS (
    SELECT lead_id, email AS "EMAIL", first_name AS "PRENOM", last_name AS "NOM", phone AS "SMS", score, scored_at,
        validated_at
    FROM cleaned JOIN scores USING (lead_id) JOIN validations USING (lead_id)
    WHERE tier IN ('A', 'B') AND deliverable)"""


def best_per_email_sql(relation: str, tie_breakers: str = "lead_id") -> str:
    return f"""(
    SELECT * FROM {relation} WHERE contains("EMAIL", '@')
    QUALIFY row_number() OVER (PARTITION BY "EMAIL" ORDER BY score DESC NULLS FIRST, {tie_breakers}) = 1)"""


def phone_columns(relation: str) -> str:
    phone_expr = f"""if(EXISTS (SELECT 1 FROM {relation} AS every WHERE every."SMS" <> ''), shown."SMS", NULL)"""
    return f'{phone_expr} AS "SMS", {phone_expr} AS "LANDLINE_NUMBER", {phone_expr} AS "WHATSAPP"'


NORMALIZE_CONTACTS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

CRM_CONTACTS_SQL = f"""
WITH {COMBINATIONS_CTE}
SELECT "EMAIL", "PRENOM", "NOM", {phone_columns("combinations")} FROM {best_per_email_sql("combinations")} AS shown"""

CRM_CSV_SQL = rf"""
SELECT "EMAIL", array_to_string([
    if(regexp_matches(cell, '[;"\r\n]'), '"' || replace(cell, '"', '""') || '"', cell)
    FOR cell IN ["EMAIL", "PRENOM", "NOM", "SMS", "LANDLINE_NUMBER", "WHATSAPP"] IF cell IS NOT NULL], ';') AS record
FROM ({CRM_CONTACTS_SQL})"""

CRM_EXPORT_DELTA_SQL = f"""
WITH {COMBINATIONS_CTE},
older AS (SELECT * FROM combinations WHERE coalesce(greatest(scored_at, validated_at) < TIMESTAMP '2025-12-01', true))
SELECT "EMAIL", if(old.lead_id IS NULL, 'added', 'changed') AS change_type, new."PRENOM", new."NOM", new."SMS"
FROM {best_per_email_sql("combinations")} AS new LEFT JOIN {best_per_email_sql("older")} AS old USING ("EMAIL")
WHERE old.lead_id IS NULL OR new."PRENOM" <> old."PRENOM" OR new."NOM" <> old."NOM" OR new."SMS" <> old."SMS"
"""

CRM_SUPPRESSION_LIST_SQL = f"""
WITH {COMBINATIONS_CTE}
SELECT email, count(*) FILTER (status = 'bounced') AS bounced,
    count(*) FILTER (status = 'unsubscribed') AS unsubscribed,
    EXISTS (SELECT 1 FROM combinations WHERE combinations."EMAIL" = cleaned.email) AS exported
FROM cleaned JOIN campaign_leads USING (lead_id)
WHERE contains(email, '@')
GROUP BY email
HAVING bounced + unsubscribed > 0"""

EXPORT_EXCLUSIONS_SQL = f"""
WITH {COMBINATIONS_CTE},
contests AS (
    SELECT DISTINCT combinations.lead_id, winner.lead_id AS winner_lead_id
    FROM combinations JOIN {best_per_email_sql("combinations")} AS winner USING ("EMAIL"))
SELECT lead_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM scores s WHERE s.lead_id = l.lead_id) THEN 'unscored'
    WHEN NOT EXISTS (SELECT 1 FROM scores s WHERE s.lead_id = l.lead_id AND tier IN ('A', 'B')) THEN 'low_tier'
    WHEN NOT EXISTS (SELECT 1 FROM validations v WHERE v.lead_id = l.lead_id) THEN 'unvalidated'
    WHEN NOT EXISTS (SELECT 1 FROM validations v WHERE v.lead_id = l.lead_id AND deliverable) THEN 'undeliverable'
    WHEN winner_lead_id IS NULL THEN 'bad_email'
    WHEN winner_lead_id = lead_id THEN 'exported'
    ELSE 'duplicate' END AS outcome, winner_lead_id
FROM leads l LEFT JOIN contests USING (lead_id)"""
