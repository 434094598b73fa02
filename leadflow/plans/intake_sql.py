"""DuckDB SQL equivalents of the intake jobs."""

from leadflow.functions.text_sql import (
    normalize_intake_email_sql,
    json_object,
    json_string,
    well_formed,
)

PAYLOADS_CTE = f"payloads AS (SELECT *, {json_object('payload')} AS doc FROM (SELECT DISTINCT * FROM submissions))"

VALIDATION_ERRORS_CTE = f"""{PAYLOADS_CTE},
faults AS (
    SELECT ingest_id, 'payload' AS field, 'not_object' AS fault FROM payloads WHERE doc IS NULL
    UNION ALL
    SELECT ingest_id, field, CASE
        WHEN kind NOT IN ('VARCHAR', 'NULL') THEN 'wrong_type'
        WHEN field IN ('sector', 'source') THEN NULL
        WHEN kind IS NULL THEN 'missing'
        WHEN kind = 'NULL' THEN 'null'
        WHEN field = 'email' AND NOT {well_formed("doc ->> 'email'")} THEN 'bad_syntax' END AS fault
    FROM (
        SELECT *, json_type(doc, '$.' || field) AS kind
        FROM (SELECT *, unnest(['full_name', 'email', 'company', 'role', 'sector', 'source']) AS field FROM payloads))
    WHERE doc IS NOT NULL AND fault IS NOT NULL)"""

ACCEPTED_CTE = f"""{VALIDATION_ERRORS_CTE},
accepted AS (
    SELECT *, CAST(to_json(struct_pack(full_name, email, company, role, sector, source)) AS VARCHAR) AS raw_data
    FROM (
        SELECT ingest_id, received_at, doc ->> 'full_name' AS full_name, {normalize_intake_email_sql("doc ->> 'email'")} AS email,
            doc ->> 'company' AS company, doc ->> 'role' AS role,
            if(json_exists(doc, '$.sector'), doc ->> 'sector', '') AS sector,
            if(json_exists(doc, '$.source'), doc ->> 'source', 'webhook') AS source
        FROM payloads ANTI JOIN faults USING (ingest_id)))"""


def _field_or_default(field: str, default: str = "") -> str:
    json_path = f"'$.{field}'"
    return f"if(json_exists(doc, {json_path}), {json_string('doc', json_path)}, '{default}') AS {field}"


DIRECT_ACCEPTED_CTE = f"""{PAYLOADS_CTE},
accepted AS (
    SELECT ingest_id, received_at, {_field_or_default("full_name")}, {_field_or_default("email")}, {_field_or_default("company")},
        {_field_or_default("role")}, {_field_or_default("sector")}, {_field_or_default("source", "webhook")}, payload AS raw_data
    FROM payloads WHERE doc IS NOT NULL)"""

INGEST_JSON_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT ingest_id, if(raw_data IS NULL, 'quarantined', 'accepted') AS status, full_name, email, company, role, sector,
    source, 'Lead ' || full_name || ' queued for processing' AS message, raw_data
FROM payloads LEFT JOIN accepted USING (ingest_id)"""

VALIDATE_PAYLOADS_SQL = f"WITH {VALIDATION_ERRORS_CTE} SELECT * FROM faults"

CHECK_EMAIL_SYNTAX_SQL = f"""
SELECT lead_id, well_formed, if(well_formed, {normalize_intake_email_sql("email")}, NULL) AS normalized
FROM (SELECT *, {well_formed("email")} AS well_formed FROM leads)"""

_CSV_CELL_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'

INGEST_CSV_SQL = f"""
WITH split AS (
    SELECT line_id, file_name, regexp_full_match(line_text || ',', '(?:{_CSV_CELL_PATTERN},){{6}}') AS whole,
        [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
         FOR cell IN regexp_extract_all(line_text || ',', '{_CSV_CELL_PATTERN},', 1)] AS cells
    FROM csv_lines WHERE line_no <> 1 AND line_text <> ''),
screened AS (
    SELECT line_id, file_name, CASE
            WHEN NOT whole THEN 'malformed'
            WHEN list_count(cells[1:4]) = 4 AND {well_formed("cells[2]")} THEN 'accepted'
            ELSE 'invalid' END AS status,
        if(status = 'accepted', cells[1:4] || [coalesce(cells[5], ''), coalesce(cells[6], 'webhook')], NULL) AS kept
    FROM split)
SELECT line_id, file_name, status, kept[1] AS full_name, {normalize_intake_email_sql("kept[2]")} AS email, kept[3] AS company,
    kept[4] AS role, kept[5] AS sector, kept[6] AS source
FROM screened"""
