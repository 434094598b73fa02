"""DuckDB reference SQL for the monitoring streams' output after all input has been processed."""

from leadflow.functions.text_sql import lower_sql
from leadflow.plans.intake_sql import ACCEPTED_CTE

STREAM_INTAKE_VOLUME_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT date_trunc('hour', payloads.received_at) AS hour_start, count(*) AS received, count(email) AS accepted,
    count(*) - count(email) AS quarantined
FROM payloads LEFT JOIN accepted USING (ingest_id)
GROUP BY hour_start"""

STREAM_SUBMISSION_BURSTS_SQL = f"""
WITH {ACCEPTED_CTE},
gaps AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY email ORDER BY received_at) AS gap
    FROM (SELECT {lower_sql("email")} AS email, received_at FROM accepted)),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY email ORDER BY received_at) AS burst
    FROM gaps)
SELECT email, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS submission_count
FROM numbered GROUP BY email, burst HAVING count(*) >= 2"""

STREAM_SCORING_LAG_SQL = """
SELECT s.ingest_id, received_at, reply_id, (epoch_us(fetched_at) - epoch_us(received_at)) // 1000 AS lag_ms
FROM (SELECT DISTINCT ingest_id, received_at FROM submissions) s LEFT JOIN score_replies r
    ON r.ingest_id = s.ingest_id AND fetched_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY s.ingest_id ORDER BY fetched_at, reply_id) = 1"""
