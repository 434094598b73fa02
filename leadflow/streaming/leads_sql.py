"""DuckDB reference SQL for the lead streams' output after all input has been processed."""

from leadflow.plans.crm_sql import COMBINATIONS_CTE, best_per_email_sql
from leadflow.plans.maintenance_sql import WRITES_CTE, updated_column
from leadflow.plans.qualification_sql import QUALIFY_LEADS_SQL
from leadflow.plans.reports_sql import LEAD_STATS_SQL

STREAM_QUALIFY_SQL = QUALIFY_LEADS_SQL

STREAM_LEAD_STATS_SQL = LEAD_STATS_SQL

STREAM_CRM_CONTACTS_SQL = f"""
WITH {COMBINATIONS_CTE} SELECT "EMAIL", "PRENOM", "NOM", "SMS", lead_id, score FROM {best_per_email_sql("combinations")}"""

STREAM_MEMBER_UPDATES_SQL = f"""
WITH {WRITES_CTE},
usable AS (
    SELECT * FROM writes ANTI JOIN violations USING (write_id)
    WHERE operation = 'update' AND table_name = 'campaign_leads')
SELECT id AS member_id, {updated_column("touch_number", "INT")}, {updated_column("status")}, {updated_column("sent_at", "TIMESTAMP")},
    {updated_column("replied_at", "TIMESTAMP")}, {updated_column("bounce_reason")}
FROM campaign_leads AS kept LEFT JOIN usable USING (campaign_id, lead_id)
GROUP BY id"""
