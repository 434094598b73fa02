"""DuckDB reference queries for the campaign jobs."""

from leadflow.functions.text_sql import normalize_text_sql, latest

ENROLL_LEADS_SQL = """
SELECT campaign_id, lead_id, 1 AS touch_number, 'pending' AS status, min(queued_at) AS requested_at
FROM pending_writes SEMI JOIN campaigns USING (campaign_id) SEMI JOIN leads USING (lead_id)
    ANTI JOIN campaign_leads USING (campaign_id, lead_id)
WHERE operation = 'insert' AND table_name = 'campaign_leads'
GROUP BY campaign_id, lead_id"""

ENROLL_QUALIFIED_LEADS_SQL = """
SELECT *, 1 AS touch_number, 'pending' AS status
FROM (
    SELECT campaign_id, lead_id
    FROM leads JOIN scores USING (lead_id) JOIN validations USING (lead_id) JOIN campaigns ON segment = sector
    WHERE tier IN ('A', 'B') AND deliverable AND campaigns.status = 'active' AND segment <> ''
    EXCEPT
    SELECT campaign_id, lead_id FROM campaign_leads)"""

CAMPAIGN_TOUCHES_SQL = """
SELECT member_id, campaign_id, lead_id, CAST(touch AS INT) AS touch,
    TIMESTAMP '2026-01-05 09:00:00' + to_hours(24 * (touch - 1) * interval_days) AS due_at
FROM (
    SELECT m.id AS member_id, campaign_id, lead_id, interval_days,
        unnest(generate_series(touch_number, touch_count)) AS touch
    FROM campaign_leads m JOIN campaigns USING (campaign_id))"""

CAMPAIGN_SEND_LIST_SQL = f"""
WITH addressed AS (
    SELECT m.*, {normalize_text_sql("email")} AS email
    FROM campaign_leads m JOIN leads USING (lead_id) WHERE contains(leads.email, '@'))
SELECT campaign_id, email, lead_id, touch_number, personalization_hook
FROM addressed m JOIN campaigns c USING (campaign_id) LEFT JOIN {latest("scores", "scored_at")} USING (lead_id)
WHERE c.status = 'active' AND m.status IN ('pending', 'sent') AND touch_number <= touch_count
    AND (sent_at IS NULL OR sent_at + to_days(interval_days) <= TIMESTAMP '2026-01-01')
    AND email NOT IN (SELECT email FROM addressed WHERE status IN ('bounced', 'unsubscribed'))
QUALIFY row_number() OVER (PARTITION BY campaign_id, email ORDER BY m.id) = 1"""


def _members_after_send(members: str, day: str) -> str:
    return f"""(
    SELECT m.* REPLACE (
        if(due.id IS NULL, touch_number, touch_number + 1) AS touch_number, coalesce(due.status, m.status) AS status,
        if(due.id IS NULL, sent_at, TIMESTAMP '{day}') AS sent_at, emails_sent + if(is_first, 1, 0) AS emails_sent)
    FROM {members} m LEFT JOIN (
        SELECT m.id, if(touch_number >= touch_count, 'completed', 'sent') AS status,
            m.id = min(m.id) OVER (PARTITION BY campaign_id, email) AS is_first
        FROM {members} m JOIN allowed USING (lead_id) JOIN campaigns c USING (campaign_id)
        WHERE c.status = 'active' AND m.status IN ('pending', 'sent') AND touch_number <= touch_count
            AND (sent_at IS NULL OR sent_at + to_days(interval_days) <= TIMESTAMP '{day}')) due USING (id))"""


ADVANCE_CAMPAIGNS_SQL = f"""
WITH addresses AS (SELECT lead_id, {normalize_text_sql("email")} AS email FROM leads WHERE contains(leads.email, '@')),
allowed AS (
    SELECT * FROM addresses WHERE email NOT IN (
        SELECT email FROM addresses JOIN campaign_leads USING (lead_id) WHERE status IN ('bounced', 'unsubscribed'))),
unsent AS (SELECT *, 0 AS emails_sent FROM campaign_leads),
week_1 AS {_members_after_send("unsent", "2026-01-01")},
week_2 AS {_members_after_send("week_1", "2026-01-08")},
week_3 AS {_members_after_send("week_2", "2026-01-15")}
SELECT id AS member_id, campaign_id, lead_id, touch_number, status, sent_at, emails_sent FROM week_3"""

CAMPAIGN_PERFORMANCE_SQL = """
SELECT campaign_id, name, count(m.id) AS members, count(sent_at) AS contacted,
    count(sent_at) FILTER (replied_at IS NOT NULL) AS replied, count(sent_at) FILTER (m.status = 'bounced') AS bounced,
    replied / nullif(contacted, 0) AS reply_rate, bounced / nullif(contacted, 0) AS bounce_rate,
    median(epoch_us(replied_at) - epoch_us(sent_at)) FILTER (replied_at >= sent_at) / 1e6 / 3600 AS median_reply_hours
FROM campaigns LEFT JOIN campaign_leads m USING (campaign_id)
GROUP BY campaign_id, name"""

REPLY_RATE_BY_TIER_SQL = """
SELECT coalesce(model_used, '') AS model_used, coalesce(tier, '') AS tier, count(*) AS contacted,
    count(replied_at) AS replied, replied / contacted AS reply_rate
FROM (
    SELECT model_used, tier, replied_at
    FROM campaign_leads m LEFT JOIN scores s ON s.lead_id = m.lead_id AND scored_at <= sent_at
    WHERE sent_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY scored_at DESC, s.id DESC) = 1)
GROUP BY 1, 2"""
