"""DuckDB SQL equivalents of the deduplication jobs, using brute force where it is easier to read."""

from leadflow.functions.text_sql import normalize_text_sql, lower_sql, strip_sql
from leadflow.plans.crm_sql import CLEANED_CTE
from leadflow.plans.intake_sql import ACCEPTED_CTE


def _latest_non_empty(field: str) -> str:
    value = strip_sql(f"leads.{field}")
    return f"last({value} ORDER BY created_at NULLS FIRST, id) FILTER ({value} <> '') AS {field}"


MERGE_DUPLICATE_LEADS_SQL = f"""
SELECT {normalize_text_sql("leads.email")} AS email, first(lead_id ORDER BY created_at NULLS FIRST, id) AS lead_id,
    count(*) AS lead_count, {_latest_non_empty("first_name")}, {_latest_non_empty("last_name")}, {_latest_non_empty("phone")},
    {_latest_non_empty("company")}, {_latest_non_empty("role")}
FROM leads WHERE contains(leads.email, '@') GROUP BY 1"""

RETURNING_SUBMITTERS_SQL = f"""
WITH {ACCEPTED_CTE},
known AS (
    SELECT {normalize_text_sql("email")} AS email, count(*) AS found, arg_min(lead_id, id) AS known_lead_id FROM leads GROUP BY 1)
SELECT ingest_id, email, row_number() OVER arrival AS submission_number,
    lag(received_at) OVER arrival AS previous_received_at, coalesce(found, 0) AS stored_leads, known_lead_id
FROM (SELECT ingest_id, received_at, {lower_sql("email")} AS email FROM accepted) LEFT JOIN known USING (email)
WINDOW arrival AS (PARTITION BY email ORDER BY received_at, ingest_id)"""

# Connected components: propagate the minimum label along ``links`` until convergence.
_LABELS_CTE = """labels (node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT links.neighbor, min(changed.label)
    FROM labels AS changed JOIN links USING (node) JOIN recurring.labels AS known ON known.node = links.neighbor
    WHERE changed.label < known.label
    GROUP BY links.neighbor)"""

RESOLVE_LEAD_IDENTITIES_SQL = f"""
WITH RECURSIVE {CLEANED_CTE},
nodes AS (SELECT lead_id AS node FROM leads),
identifiers AS (
    SELECT lead_id, 'email' AS kind, email AS value FROM cleaned WHERE contains(email, '@')
    UNION ALL SELECT lead_id, 'phone', phone FROM cleaned WHERE length(phone) = 11
    UNION ALL SELECT lead_id, 'link', {normalize_text_sql("linkedin_url")} AS link FROM leads WHERE link <> ''),
anchored AS (SELECT lead_id, min(lead_id) OVER (PARTITION BY kind, value) AS anchor FROM identifiers),
links AS (SELECT lead_id AS node, anchor AS neighbor FROM anchored UNION SELECT anchor, lead_id FROM anchored),
{_LABELS_CTE}
SELECT node AS lead_id, label AS identity_id, count(*) OVER (PARTITION BY label) AS identity_size FROM labels"""

CLUSTER_COMPANY_NAMES_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT {normalize_text_sql("company")} AS node, count(*) AS lead_count FROM leads WHERE node <> '' GROUP BY node),
places AS (SELECT node, unnest(range(length(node) + 1)) AS place FROM nodes WHERE length(node) >= 6),
gaps AS (
    SELECT node, left(node, place) AS head, unnest([substr(node, place + 1), substr(node, place + 2)]) AS tail
    FROM places),
links AS (SELECT DISTINCT a.node, b.node AS neighbor FROM gaps a JOIN gaps b USING (head, tail)),
{_LABELS_CTE}
SELECT node AS name, lead_count, first(node) OVER (PARTITION BY label ORDER BY lead_count DESC, node) AS canonical_name,
    count(*) OVER (PARTITION BY label) AS cluster_size
FROM nodes JOIN labels USING (node)"""
