"""DuckDB reference queries for the final results of the monitoring streams."""

from ridgemill.plans.matching_sql import SCORED_CTE

STREAM_WATCHLIST_HITS = f"""WITH pairs AS (
    SELECT w.template_id AS p, t.template_id AS g, t.image_id, t.extracted_at
    FROM templates w JOIN templates t ON w.image_id <> t.image_id
    WHERE w.template_id IN (SELECT template_id FROM group_members WHERE group_name = 'probe')
), {SCORED_CTE}
SELECT g AS template_id, p AS probe_template_id, image_id, extracted_at, score
FROM scored WHERE score >= 30
"""

STREAM_BEST_CANDIDATES = """
WITH best AS (
    FROM score_history WHERE probe_id <> gallery_id AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY probe_id, gallery_id ORDER BY score DESC, scored_at) = 1
)
SELECT probe_id,
       (row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, gallery_id))::INT AS place,
       gallery_id, score, scored_at AS reached_at
FROM best QUALIFY place <= 3
"""

STREAM_SCORE_WINDOWS = """
SELECT run_id, date_trunc('hour', scored_at) AS hour_start, count(*) AS comparisons,
       count(*) FILTER (probe_id IS NULL OR gallery_id IS NULL OR score IS NULL) AS failures,
       count(*) FILTER (probe_id <> gallery_id AND score >= 40) AS hits,
       avg(score) FILTER (probe_id <> gallery_id) AS mean_score,
       max(score) FILTER (probe_id <> gallery_id) AS max_score
FROM score_history GROUP BY ALL
"""
