"""DuckDB reference queries for the score analytics jobs."""

PAIRS_CTE = """
pairs AS (
    SELECT probe_id, gallery_id, max(score) AS score FROM score_history
    WHERE probe_id <> gallery_id AND score IS NOT NULL GROUP BY ALL
), partners AS (
    SELECT own, other, max(score) AS score
    FROM (
        SELECT probe_id AS own, gallery_id AS other, score FROM pairs
        UNION ALL SELECT gallery_id, probe_id, score FROM pairs)
    GROUP BY ALL
)"""

LABELLED_CTE = f"""{PAIRS_CTE}, labelled AS (
    SELECT pairs.*, p.finger_id = g.finger_id AS genuine,
           p.finger_id AS probe_finger, p.subject_id AS probe_subject_id,
           g.finger_id AS gallery_finger, g.subject_id AS gallery_subject_id
    FROM pairs
    JOIN finger_labels p ON p.image_id = probe_id
    JOIN finger_labels g ON g.image_id = gallery_id
)"""

CANDIDATE_LISTS = f"""WITH {PAIRS_CTE}
SELECT probe_id, (row_number() OVER ranked)::INT AS place, gallery_id, score,
       score::BIGINT - lead(score) OVER ranked AS margin,
       count(*) OVER (PARTITION BY probe_id) AS candidates
FROM pairs WINDOW ranked AS (PARTITION BY probe_id ORDER BY score DESC, gallery_id)
QUALIFY place <= 10
"""

NORMALIZE_SCORES = f"""WITH {PAIRS_CTE}
SELECT *, (score - avg(score) OVER p) / nullif(stddev_pop(score) OVER p, 0) AS probe_z,
       (score - avg(score) OVER g) / nullif(stddev_pop(score) OVER g, 0) AS gallery_z
FROM pairs WINDOW p AS (PARTITION BY probe_id), g AS (PARTITION BY gallery_id)
"""

MUTUAL_BEST_MATCHES = f"""WITH {PAIRS_CTE}, best AS (
    FROM partners QUALIFY row_number() OVER (PARTITION BY own ORDER BY score DESC, other) = 1
), rest AS (
    SELECT own, max(score) AS score FROM partners ANTI JOIN best USING (own, other) GROUP BY ALL
)
SELECT a.own AS image_a, b.own AS image_b, a.score, greatest(x.score, y.score) AS runner_up
FROM best a JOIN best b ON a.other = b.own AND b.other = a.own
LEFT JOIN rest x ON x.own = a.own
LEFT JOIN rest y ON y.own = b.own
WHERE a.own < b.own AND a.score >= 40
"""

RUN_SCORE_DRIFT = """
WITH scored AS (
    SELECT run_id, max(score)::BIGINT AS current, lag(max(score)) OVER (
        PARTITION BY probe_id, gallery_id ORDER BY started_at, run_id) AS earlier
    FROM score_history JOIN match_runs USING (run_id)
    WHERE probe_id IS NOT NULL AND gallery_id IS NOT NULL AND score IS NOT NULL
    GROUP BY probe_id, gallery_id, run_id, started_at
)
SELECT run_id, count(current) AS pairs, count(earlier) AS rescored,
       count(*) FILTER (current <> earlier) AS changed,
       count(*) FILTER ((current >= 40) <> (earlier >= 40)) AS flipped,
       avg(abs(current - earlier)) AS mean_abs_change
FROM match_runs LEFT JOIN scored USING (run_id) GROUP BY ALL
"""

FUSE_SUBJECT_SCORES = f"""WITH {LABELLED_CTE}, by_finger AS (
    SELECT probe_subject_id, gallery_subject_id, probe_finger, max(score) AS score
    FROM labelled GROUP BY ALL
)
SELECT probe_subject_id, (row_number() OVER (
           PARTITION BY probe_subject_id ORDER BY sum(score) DESC, gallery_subject_id
       ))::INT AS place,
       gallery_subject_id, count(*) AS fingers, sum(score)::BIGINT AS fused_score
FROM by_finger GROUP BY probe_subject_id, gallery_subject_id QUALIFY place <= 3
"""

# Sorted scores per run, for validating the approximate quantiles.
SORTED_SCORES_BY_RUN = """
SELECT run_id, list(score ORDER BY score) FROM score_history
WHERE probe_id <> gallery_id AND score IS NOT NULL GROUP BY run_id
"""

# Exact counts, for validating the coverage estimates.
EXACT_COVERAGE = """
WITH complete AS (
    FROM score_history WHERE probe_id IS NOT NULL AND gallery_id IS NOT NULL AND score IS NOT NULL
)
SELECT run_id, count(*) AS comparisons, count(DISTINCT probe_id) AS probes,
       count(DISTINCT (probe_id, gallery_id)) AS pairs,
       (SELECT count(DISTINCT (probe_id, gallery_id)) FROM complete e WHERE e.run_id <= c.run_id)
           AS pairs_so_far
FROM complete c GROUP BY run_id
"""
