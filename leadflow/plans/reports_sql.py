"""DuckDB SQL equivalents of the reports."""

from leadflow.functions.text_sql import (
    exact_mean,
    normalize_text_sql,
    latest,
    strip_sql,
)

_LATEST_CTE = f"""last_score AS {latest("scores", "scored_at")},
last_validation AS {latest("validations", "validated_at")},
last_enrichment AS {latest("enrichments", "enriched_at")},
outreach AS (
    SELECT lead_id, count(*) AS memberships, count(sent_at) > 0 AS was_contacted, count(replied_at) > 0 AS has_replied,
        bool_or(status = 'bounced') AS has_bounced
    FROM campaign_leads GROUP BY lead_id)"""

_TIER_COUNTS = (
    "count(*) FILTER (tier = 'A') AS tier_a, count(*) FILTER (tier = 'B') AS tier_b"
)

LEAD_STATS_SQL = f"""
SELECT count(*) AS total, {_TIER_COUNTS}, {exact_mean("score")} AS avg_score
FROM leads LEFT JOIN scores USING (lead_id)"""

STATS_BY_SEGMENT_SQL = f"""
SELECT ['sector_source', 'sector', 'source', 'all'][grouping(industry, channel) + 1] AS level,
    coalesce(industry, '*') AS sector, coalesce(channel, '*') AS source, count(*) AS total,
    count(DISTINCT lead_id) AS lead_count, {_TIER_COUNTS}, {exact_mean("score")} AS avg_score
FROM (SELECT lead_id, coalesce(sector, '') AS industry, coalesce(source, '') AS channel FROM leads)
    LEFT JOIN scores USING (lead_id)
GROUP BY CUBE (industry, channel)"""

DAILY_LEAD_TREND_SQL = """
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
    FROM leads),
daily AS (
    SELECT day, count(lead_id) AS new_leads,
        count(*) FILTER (lead_id IN (SELECT lead_id FROM scores WHERE tier IN ('A', 'B'))) AS good_leads
    FROM calendar LEFT JOIN leads ON CAST(created_at AS DATE) = day
    GROUP BY day)
SELECT *, CAST(sum(new_leads) OVER (ORDER BY day ROWS 6 PRECEDING) AS BIGINT) AS new_leads_7d,
    CAST(sum(new_leads) OVER (ORDER BY day) AS BIGINT) AS running_total
FROM daily"""

LEAD_FIELD_COMPLETENESS_SQL = f"""
SELECT coalesce(source, '') AS source, field, count(*) AS lead_count, count(*) - count(value) AS null_count,
    count(*) FILTER ({strip_sql("value")} = '') AS blank_count, count(DISTINCT value) AS distinct_values,
    CAST(max(length(value)) AS INT) AS max_length
FROM leads UNPIVOT INCLUDE NULLS (value FOR field IN (first_name, last_name, email, phone, company, role, sector))
GROUP BY 1, 2"""

LEADS_SCORED_SQL = """
SELECT lead_id, full_name, email, company, role, sector, score, tier, personalization_hook, deliverable, created_at
FROM leads LEFT JOIN scores USING (lead_id) LEFT JOIN validations USING (lead_id)"""

QUALIFIED_LEADS_SQL = """
SELECT lead_id, first_name, last_name, email, phone, company, sector, score, tier, personalization_hook
FROM leads JOIN scores USING (lead_id) JOIN validations USING (lead_id)
WHERE tier IN ('A', 'B') AND deliverable"""

TOP_LEADS_PER_SECTOR_SQL = f"""
WITH {_LATEST_CTE}
SELECT coalesce(leads.sector, '') AS sector,
    CAST(row_number() OVER (PARTITION BY coalesce(leads.sector, '') ORDER BY score DESC, lead_id) AS INT)
        AS sector_rank,
    lead_id, full_name, company, score, tier, personalization_hook
FROM leads JOIN last_score USING (lead_id) JOIN last_validation USING (lead_id)
WHERE score IS NOT NULL AND deliverable
QUALIFY sector_rank <= 25"""

CURRENT_LEAD_PROFILES_SQL = f"""
WITH {_LATEST_CTE}
SELECT lead_id, email, company, score, tier, scored_at, deliverable, is_catch_all, company_desc, employee_count,
    (SELECT count(*) FROM scores WHERE scores.lead_id = leads.lead_id) AS score_count,
    coalesce(memberships, 0) AS campaign_count
FROM leads LEFT JOIN last_score USING (lead_id) LEFT JOIN last_validation USING (lead_id)
    LEFT JOIN last_enrichment USING (lead_id) LEFT JOIN outreach USING (lead_id)"""

REFRESH_QUEUE_SQL = f"""
WITH {_LATEST_CTE},
stages AS (
    SELECT lead_id, 'verify' AS stage, done.id, deliverable IS NULL AS failed, validated_at AS last_done_at
    FROM leads LEFT JOIN last_validation done USING (lead_id)
    UNION ALL
    SELECT lead_id, 'enrich', done.id, coalesce(company_desc, '') = '', enriched_at
    FROM leads LEFT JOIN last_enrichment done USING (lead_id)
    UNION ALL
    SELECT lead_id, 'score', done.id, score IS NULL OR rationale = 'Scoring failed', scored_at
    FROM leads LEFT JOIN last_score done USING (lead_id))
SELECT lead_id, stage, CASE WHEN id IS NULL THEN 'missing' WHEN failed THEN 'failed'
    WHEN last_done_at IS NULL OR last_done_at < TIMESTAMP '2025-07-01' THEN 'stale' END AS cause, last_done_at
FROM stages WHERE cause IS NOT NULL"""

ACCOUNT_ROLLUP_SQL = f"""
WITH {_LATEST_CTE}
SELECT {normalize_text_sql("company")} AS account, count(*) AS lead_count,
    count(DISTINCT {normalize_text_sql("email")}) FILTER (contains(email, '@')) AS contacts,
    count(*) FILTER (tier = 'A') AS tier_a_leads, avg(score) AS avg_score,
    first(lead_id ORDER BY score DESC, lead_id) FILTER (score IS NOT NULL) AS best_lead_id,
    count(*) FILTER (has_replied) AS replied_leads
FROM leads LEFT JOIN last_score USING (lead_id) LEFT JOIN outreach USING (lead_id)
WHERE account <> ''
GROUP BY account"""

TECH_STACK_TIERS_SQL = f"""
WITH {_LATEST_CTE},
elements AS (
    SELECT lead_id, unnest(json_extract(TRY_CAST(tech_stack AS JSON), '$[*]')) AS element FROM last_enrichment),
tools AS (
    SELECT DISTINCT lead_id, {normalize_text_sql("element ->> '$'")} AS tool FROM elements WHERE json_type(element) = 'VARCHAR')
SELECT tool, count(*) AS lead_count, count(*) FILTER (tier = 'A') AS tier_a_leads,
    count(DISTINCT nullif({normalize_text_sql("company")}, '')) AS accounts
FROM tools JOIN leads USING (lead_id) LEFT JOIN last_score USING (lead_id)
WHERE tool <> ''
GROUP BY tool"""

DOMAIN_DELIVERABILITY_SQL = f"""
WITH {_LATEST_CTE}
SELECT regexp_extract({normalize_text_sql("email")}, '@([^@]*)$', 1) AS domain, count(*) AS lead_count, count(v.id) AS validated,
    count(*) FILTER (v.deliverable) AS deliverable, count(*) FILTER (is_catch_all) AS catch_all,
    count(*) FILTER (NOT mx_found) AS no_mx, count(*) FILTER (was_contacted) AS contacted,
    count(*) FILTER (has_bounced) AS bounced
FROM leads LEFT JOIN last_validation v USING (lead_id) LEFT JOIN outreach USING (lead_id)
WHERE domain <> ''
GROUP BY domain"""

GATE_THRESHOLD_SWEEP_SQL = f"""
WITH {_LATEST_CTE},
settings AS (
    SELECT CAST(range AS INT) AS threshold, unnest([false, true]) AS drop_catch_all FROM range(0, 101, 5)),
checked AS (SELECT * FROM leads JOIN last_validation USING (lead_id) LEFT JOIN outreach USING (lead_id))
SELECT threshold, drop_catch_all, count(lead_id) AS passing, count(*) FILTER (was_contacted) AS contacted,
    count(*) FILTER (has_bounced) AS bounced, count(*) FILTER (has_replied) AS replied
FROM settings LEFT JOIN checked ON hunter_score >= threshold AND NOT (drop_catch_all AND is_catch_all IS true)
GROUP BY threshold, drop_catch_all"""
