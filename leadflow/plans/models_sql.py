"""DuckDB equivalents of the scoring model audits that can be expressed in SQL."""

TIER_BANDS_SQL = """
SELECT id AS score_id, lead_id, score, tier,
    CASE WHEN score < 50 THEN 'C' WHEN score < 80 THEN 'B' WHEN score >= 80 THEN 'A' END AS expected_tier,
    tier <> expected_tier AS tier_mismatch
FROM scores"""

TIER_TRANSITIONS_SQL = """
SELECT from_model, to_model, from_tier, to_tier, count(*) AS transitions, avg(change) AS avg_change,
    avg(abs(change)) AS avg_abs_change
FROM (
    SELECT lag(coalesce(model_used, '')) OVER history AS from_model, coalesce(model_used, '') AS to_model,
        lag(tier) OVER history AS from_tier, tier AS to_tier, CAST(score AS BIGINT) - lag(score) OVER history AS change
    FROM scores
    WHERE lead_id IS NOT NULL AND score IS NOT NULL AND tier IS NOT NULL AND scored_at IS NOT NULL
        AND rationale IS DISTINCT FROM 'Scoring failed'
    WINDOW history AS (PARTITION BY lead_id ORDER BY scored_at, id))
WHERE from_tier IS NOT NULL
GROUP BY ALL"""
