"""DuckDB SQL equivalents of the maintenance jobs."""

from leadflow.functions.text_sql import (
    normalize_text_sql,
    normalize_intake_email_sql,
    json_object,
    name_based_uuid,
    well_formed,
)
from leadflow.plans.intake_sql import DIRECT_ACCEPTED_CTE, INGEST_CSV_SQL
from leadflow.plans.providers_sql import RESEARCH_CTE, VERDICTS_CTE
from leadflow.schema import STORED_TABLES

_SCHEMA_VALUES = ",\n        ".join(
    f"('{name}', '{field.name}', '{field.kind}', {field.limit or 'NULL'}, {field.required}, '{field.default or ''}')"
    for name, table in STORED_TABLES.items()
    for field in table.body_fields
)

WRITES_CTE = f"""declared (table_name, column_name, kind, max_length, required, fill) AS (
    VALUES {_SCHEMA_VALUES}),
writes AS (
    SELECT *, {json_object("body")} AS doc
    FROM (SELECT DISTINCT * FROM pending_writes) SEMI JOIN declared USING (table_name)),
inserts AS (SELECT * FROM writes WHERE operation = 'insert'),
cells AS (
    SELECT *, json_type(doc, '$.' || column_name) AS given, json_extract_string(doc, '$.' || column_name) AS text,
        given IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
        is_number AND regexp_full_match(text, '-?[0-9]+') AS is_whole
    FROM writes JOIN declared USING (table_name) WHERE doc IS NOT NULL),
violations AS (
    SELECT write_id, table_name, 'body' AS column_name, 'not_object' AS rule FROM writes WHERE doc IS NULL
    UNION ALL
    SELECT write_id, table_name, column_name, CASE
        WHEN text IS NULL THEN if(required, 'not_null', NULL)
        WHEN kind IN ('text', 'tier', 'time') AND given <> 'VARCHAR' OR kind = 'int' AND NOT is_whole
            OR kind = 'decimal' AND NOT is_number OR kind = 'flag' AND given <> 'BOOLEAN'
            OR kind = 'time' AND text IS DISTINCT FROM strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            THEN 'wrong_type'
        WHEN kind = 'tier' AND text NOT IN ('A', 'B', 'C') THEN 'bad_tier'
        WHEN length(text) > max_length THEN 'too_long'
        WHEN kind = 'int' AND TRY_CAST(text AS INT) IS NULL
            OR kind = 'decimal' AND abs(TRY_CAST(text AS DOUBLE)) >= 99.995
            OR column_name = 'score' AND TRY_CAST(text AS INT) NOT BETWEEN 0 AND 100 THEN 'out_of_range'
        END AS rule
    FROM cells WHERE rule IS NOT NULL)"""


def updated_column(column: str, sql_type: str = "VARCHAR") -> str:
    """Build an aggregate that takes ``column`` from the latest update that sets it, falling back to ``kept``."""
    has_column = f"json_exists(doc, '$.{column}')"
    latest_value = (
        f"last(doc ->> '{column}' ORDER BY queued_at, write_id) FILTER ({has_column})"
    )
    return f"if(bool_or({has_column}), CAST({latest_value} AS {sql_type}), any_value(kept.{column})) AS {column}"


CHECK_ROWS_SQL = (
    f"WITH {WRITES_CTE} SELECT * FROM violations SEMI JOIN inserts USING (write_id)"
)

CONFORM_TABLE_SQL = f"""
WITH {WRITES_CTE}
SELECT write_id, table_name, column_name, CASE
        WHEN given IS NULL THEN if(fill = 'now', '2026-01-01 00:00:00', fill)
        WHEN given IN ('VARCHAR', 'BOOLEAN') OR is_whole THEN text END AS value,
    given IS NULL AS defaulted
FROM cells WHERE operation = 'insert' AND fill <> ''"""

ASSIGN_KEYS_SQL = f"""
SELECT write_id, table_name, coalesce(given, {name_based_uuid("write", "write_id")}) AS row_key,
    given IS NULL AS assigned
FROM (SELECT DISTINCT *, if(table_name = 'leads', lead_id, campaign_id) AS given FROM pending_writes)
WHERE operation = 'insert' AND table_name IN ('leads', 'campaigns')"""

CHECK_UNIQUE_SQL = f"""
WITH {WRITES_CTE},
pool AS (
    SELECT 'leads' AS table_name, lead_id AS key_value, true AS is_stored FROM leads
    UNION ALL SELECT 'campaigns', campaign_id, true FROM campaigns
    UNION ALL SELECT 'campaign_leads', campaign_id || '/' || lead_id, true FROM campaign_leads
    UNION ALL SELECT table_name, CASE table_name WHEN 'leads' THEN lead_id WHEN 'campaigns' THEN campaign_id
        WHEN 'campaign_leads' THEN campaign_id || '/' || lead_id END, false FROM inserts)
SELECT table_name, key_value, count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS pending_rows
FROM pool WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

CHECK_REFERENCES_SQL = f"""
WITH {WRITES_CTE},
all_rows AS (
    SELECT 'pending' AS origin, table_name, write_id AS row_id, lead_id, campaign_id FROM inserts
    UNION ALL SELECT 'stored', 'leads', id, lead_id, NULL FROM leads
    UNION ALL SELECT 'stored', 'scores', id, lead_id, NULL FROM scores
    UNION ALL SELECT 'stored', 'validations', id, lead_id, NULL FROM validations
    UNION ALL SELECT 'stored', 'enrichments', id, lead_id, NULL FROM enrichments
    UNION ALL SELECT 'stored', 'campaigns', id, NULL, campaign_id FROM campaigns
    UNION ALL SELECT 'stored', 'campaign_leads', id, lead_id, campaign_id FROM campaign_leads)
SELECT origin, table_name, row_id, 'lead_id' AS column_name, lead_id AS missing_key
FROM all_rows ANTI JOIN (SELECT lead_id FROM all_rows WHERE table_name = 'leads') USING (lead_id)
WHERE table_name NOT IN ('leads', 'campaigns') AND lead_id IS NOT NULL
UNION ALL
SELECT origin, table_name, row_id, 'campaign_id', campaign_id
FROM all_rows ANTI JOIN (SELECT campaign_id FROM all_rows WHERE table_name = 'campaigns') USING (campaign_id)
WHERE table_name = 'campaign_leads' AND campaign_id IS NOT NULL"""

LOAD_PENDING_ROWS_SQL = f"""
WITH {WRITES_CTE},
valid AS (SELECT * FROM inserts ANTI JOIN violations USING (write_id)),
claims AS (
    SELECT table_name, lead_id, campaign_id, write_id FROM valid
    UNION ALL SELECT 'leads', lead_id, NULL, NULL FROM leads
    UNION ALL SELECT 'campaigns', NULL, campaign_id, NULL FROM campaigns
    UNION ALL SELECT 'campaign_leads', lead_id, campaign_id, NULL FROM campaign_leads),
ranked AS (
    SELECT write_id, CASE table_name WHEN 'leads' THEN [lead_id] WHEN 'campaigns' THEN [campaign_id]
            WHEN 'campaign_leads' THEN [campaign_id, lead_id] END AS row_key,
        row_number() OVER (PARTITION BY table_name, row_key ORDER BY write_id NULLS FIRST) AS place
    FROM claims)
SELECT write_id, table_name, CASE
    WHEN place IS NULL THEN 'invalid'
    WHEN table_name NOT IN ('leads', 'campaigns') AND lead_id IS NOT NULL
            AND lead_id NOT IN (SELECT lead_id FROM claims WHERE table_name = 'leads' AND lead_id IS NOT NULL)
        OR table_name = 'campaign_leads' AND campaign_id IS NOT NULL
            AND campaign_id NOT IN (
                SELECT campaign_id FROM claims WHERE table_name = 'campaigns' AND campaign_id IS NOT NULL)
        THEN 'orphan'
    WHEN list_count(row_key) = len(row_key) AND place > 1 THEN 'duplicate'
    ELSE 'loaded' END AS outcome
FROM inserts LEFT JOIN ranked USING (write_id)"""

MERGE_LEAD_UPDATES_SQL = f"""
WITH {WRITES_CTE},
usable AS (
    SELECT * FROM writes
    WHERE operation = 'update' AND table_name = 'leads' AND write_id NOT IN (
        SELECT write_id FROM violations WHERE column_name IN ('body', 'first_name', 'last_name', 'email', 'phone')))
SELECT lead_id, {updated_column("first_name")}, {updated_column("last_name")}, {updated_column("email")}, {updated_column("phone")},
    count(write_id) AS updates, coalesce(max(queued_at), any_value(kept.updated_at)) AS updated_at
FROM leads AS kept LEFT JOIN usable USING (lead_id)
GROUP BY lead_id"""


def _removed(table: str) -> str:
    row_count = (
        f"(SELECT count(*) FROM {table} WHERE {table}.lead_id = requests.lead_id)"
    )
    return f"if(outcome = 'deleted', {row_count}, 0) AS {table}_removed"


DELETE_LEADS_SQL = f"""
WITH requests AS (
    SELECT DISTINCT lead_id, CASE
        WHEN lead_id NOT IN (SELECT lead_id FROM leads) THEN 'unknown'
        WHEN lead_id IN (SELECT lead_id FROM campaign_leads) THEN 'blocked' ELSE 'deleted' END AS outcome
    FROM pending_writes WHERE operation = 'delete' AND table_name = 'leads' AND lead_id IS NOT NULL)
SELECT *, {_removed("scores")}, {_removed("validations")}, {_removed("enrichments")} FROM requests"""

PURGE_DELETED_LEADS_SQL = f"""
WITH {DIRECT_ACCEPTED_CTE},
doomed AS (SELECT lead_id FROM ({DELETE_LEADS_SQL}) WHERE outcome = 'deleted'),
addresses AS (SELECT lead_id, {normalize_text_sql("email")} AS address FROM leads WHERE contains(email, '@')),
erased AS (
    SELECT address FROM addresses SEMI JOIN doomed USING (lead_id)
    EXCEPT SELECT address FROM addresses ANTI JOIN doomed USING (lead_id)),
submitted AS (SELECT ingest_id FROM accepted WHERE {normalize_text_sql("email")} IN (FROM erased))
SELECT table_name, row_id, count(*) AS rows_removed
FROM (
    SELECT 'leads' AS table_name, id AS row_id FROM leads SEMI JOIN doomed USING (lead_id)
    UNION ALL SELECT 'scores', id FROM scores SEMI JOIN doomed USING (lead_id)
    UNION ALL SELECT 'validations', id FROM validations SEMI JOIN doomed USING (lead_id)
    UNION ALL SELECT 'enrichments', id FROM enrichments SEMI JOIN doomed USING (lead_id)
    UNION ALL SELECT 'submissions', ingest_id FROM submissions SEMI JOIN submitted USING (ingest_id)
    UNION ALL SELECT 'score_replies', reply_id FROM score_replies SEMI JOIN submitted USING (ingest_id)
    UNION ALL SELECT 'verify_replies', reply_id FROM verify_replies WHERE {normalize_text_sql("email")} IN (FROM erased)
    UNION ALL SELECT 'csv_lines', line_id FROM ({INGEST_CSV_SQL}) WHERE {normalize_text_sql("email")} IN (FROM erased))
GROUP BY ALL"""

DELETE_CAMPAIGNS_SQL = """
SELECT campaign_id, CASE
        WHEN campaign_id NOT IN (SELECT campaign_id FROM campaigns) THEN 'unknown'
        WHEN count(id) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
    count(id) AS members
FROM (SELECT DISTINCT campaign_id FROM pending_writes WHERE operation = 'delete' AND table_name = 'campaigns')
    LEFT JOIN campaign_leads USING (campaign_id)
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id"""

BACKFILL_LEAD_DETAILS_SQL = f"""
WITH {VERDICTS_CTE}, {RESEARCH_CTE}
SELECT lead_id, 'validations' AS table_name, reply_id
FROM leads ANTI JOIN validations USING (lead_id) JOIN verdicts ON verdicts.email = {normalize_intake_email_sql("leads.email")}
WHERE NOT failed AND {well_formed("leads.email")}
UNION ALL
SELECT lead_id, 'enrichments', reply_id
FROM leads ANTI JOIN enrichments USING (lead_id) JOIN research USING (company)
WHERE outcome = 'ok'"""
