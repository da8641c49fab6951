"""DuckDB reference queries for the final results of the verification streams."""

from ridgemill.plans.search_sql import DECIDED_CTE

STREAM_VERIFY_REQUESTS = f"""WITH {DECIDED_CTE}
SELECT station_id, requested_at::DATE AS request_day, count(*) AS requests,
       count(*) FILTER (decision = 'accept') AS accepted,
       count(*) FILTER (decision = 'reject') AS rejected,
       count(*) FILTER (decision = 'unknown') AS unresolved
FROM decided GROUP BY ALL
"""

STREAM_ATTEMPT_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(requested_at >= INTERVAL 5 MINUTE + lag(requested_at) OVER (
        PARTITION BY claimed_template_id ORDER BY requested_at), true) AS opens
    FROM (SELECT DISTINCT * FROM verify_requests WHERE claimed_template_id IS NOT NULL)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY claimed_template_id ORDER BY requested_at) AS n
    FROM marked
)
SELECT claimed_template_id, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) AS attempts, count(DISTINCT probe_template_id) AS probes
FROM numbered GROUP BY claimed_template_id, n HAVING attempts >= 3
"""
