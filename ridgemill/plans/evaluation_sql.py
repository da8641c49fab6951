"""DuckDB reference queries for the evaluation jobs."""

from ridgemill.plans.scores_sql import LABELLED_CTE
from ridgemill.plans.templates_sql import MINUTIAE_CTE, code_or_unknown


def _rates(threshold: str) -> str:
    return f"""avg((score >= {threshold})::INT) FILTER (NOT genuine) AS false_match_rate,
       avg((score < {threshold})::INT) FILTER (genuine) AS false_non_match_rate"""


ERROR_RATE_CURVE = f"""WITH {LABELLED_CTE}
SELECT threshold, count(*) FILTER (genuine AND score = threshold) AS genuine_at,
       count(*) FILTER (NOT genuine AND score = threshold) AS impostor_at, {_rates("threshold")}
FROM labelled, (SELECT DISTINCT score AS threshold FROM labelled) GROUP BY threshold
"""

OPERATING_THRESHOLDS = f"""WITH {LABELLED_CTE}, curve AS (
    SELECT threshold, {_rates("threshold")},
           count(*) FILTER (genuine) AS mates, count(*) FILTER (NOT genuine) AS impostors,
           count(*) FILTER (genuine AND score < threshold) AS missed,
           count(*) FILTER (NOT genuine AND score >= threshold) AS let_in
    FROM labelled, (
        SELECT score::BIGINT AS threshold FROM labelled
        UNION SELECT max(score::BIGINT) + 1 FROM labelled)
    GROUP BY threshold HAVING mates > 0 AND impostors > 0
), options AS (
    SELECT 'fmr_' || odds AS goal, 0 AS gap, curve.*
    FROM curve, (VALUES (100), (1000), (10000)) goals(odds) WHERE let_in * odds <= impostors
    UNION ALL SELECT 'equal_error', abs(let_in * mates - missed * impostors), * FROM curve
)
SELECT goal, threshold, false_match_rate, false_non_match_rate FROM options
QUALIFY row_number() OVER (PARTITION BY goal ORDER BY gap, threshold) = 1
"""

RANK_ACCURACY_CURVE = f"""WITH {LABELLED_CTE}, ranks AS (
    SELECT probe_id, 1 + count(*) FILTER (NOT genuine AND score >= mate) AS place
    FROM labelled
    JOIN (SELECT probe_id, max(score) AS mate FROM labelled WHERE genuine GROUP BY ALL)
        USING (probe_id)
    GROUP BY probe_id
)
SELECT k::INT AS k, count(place) AS probes, count(*) FILTER (place <= k) AS hits,
       avg((place <= k)::INT) AS hit_rate
FROM range(1, 21) steps(k) LEFT JOIN ranks ON true GROUP BY ALL
"""

OPEN_SET_ERROR_CURVE = f"""WITH {LABELLED_CTE}, searches AS (
    SELECT max(score) FILTER (genuine) AS mate, max(score) FILTER (NOT genuine) AS stranger
    FROM labelled GROUP BY probe_id
), outcomes AS (
    SELECT t::INT AS threshold, mate < t OR coalesce(mate <= stranger, false) AS missed,
           CASE WHEN mate IS NULL THEN stranger >= t END AS alarmed
    FROM range(0, 201, 10) steps(t) LEFT JOIN searches ON true
)
SELECT threshold, count(*) FILTER (missed) AS misses, count(*) FILTER (alarmed) AS false_alarms,
       avg(missed::INT) AS miss_rate, avg(alarmed::INT) AS false_alarm_rate
FROM outcomes GROUP BY ALL
"""

ERROR_RATES_BY_COHORT = f"""WITH {LABELLED_CTE}, cohorts AS (
    SELECT genuine, score, {code_or_unknown("gender", "MF")} AS sex,
           {code_or_unknown("pattern_class", "ALRTW")} AS pattern
    FROM labelled LEFT JOIN images ON image_id = probe_id
)
SELECT coalesce(sex, 'all') AS gender, coalesce(pattern, 'all') AS pattern_class,
       count(*) FILTER (genuine) AS genuine_pairs, count(*) FILTER (NOT genuine) AS impostor_pairs,
       {_rates("40")}
FROM cohorts GROUP BY CUBE (sex, pattern) HAVING count(*) > 0
"""

ERROR_RATE_UNCERTAINTY = f"""WITH {LABELLED_CTE}, subjects AS (
    SELECT if(genuine, 'false_non_match', 'false_match') AS measure, count(*) AS n,
           count(*) FILTER (if(genuine, score < 40, score >= 40)) AS e
    FROM labelled GROUP BY genuine, probe_subject_id
)
SELECT measure, count(*) AS subjects, sum(n)::BIGINT AS pairs, sum(e)::BIGINT AS errors, rate,
       sqrt(sum((e - rate * n) ** 2)) / sum(n) AS standard_error
FROM subjects JOIN (SELECT measure, sum(e) / sum(n) AS rate FROM subjects GROUP BY ALL)
    USING (measure)
GROUP BY measure, rate
"""

FALSE_MATCH_HUBS = f"""WITH {LABELLED_CTE}, sides AS (
    SELECT probe_id AS image_id, true AS as_probe, gallery_finger AS finger, score >= 40 AS wrong
    FROM labelled WHERE NOT genuine
    UNION ALL SELECT gallery_id, false, probe_finger, score >= 40 FROM labelled WHERE NOT genuine
)
SELECT image_id, count(*) AS impostor_pairs, count(*) FILTER (wrong AND as_probe) AS false_as_probe,
       count(*) FILTER (wrong AND NOT as_probe) AS false_as_gallery,
       count(DISTINCT finger) FILTER (wrong) AS other_fingers, avg(wrong::INT) AS false_match_rate
FROM sides GROUP BY image_id HAVING bool_or(wrong)
"""

LABEL_CONFLICTS = f"""WITH {LABELLED_CTE}, seen AS (
    SELECT own, a.finger_id, other, b.finger_id AS other_finger_id, score,
           max(score) FILTER (a.finger_id = b.finger_id) OVER (PARTITION BY own) AS own_score
    FROM partners
    JOIN finger_labels a ON a.image_id = own JOIN finger_labels b ON b.image_id = other
)
SELECT own AS image_id, finger_id, own_score, other AS other_image_id, other_finger_id,
       score AS other_score
FROM seen WHERE finger_id <> other_finger_id
QUALIFY row_number() OVER (PARTITION BY own ORDER BY score DESC, other) = 1
    AND score >= 60 AND coalesce(own_score::BIGINT * 2 < score, true)
"""

CLASS_FILTER_TRADEOFF = f"""WITH prints AS (
    SELECT image_id, finger_id, {code_or_unknown("pattern_class", "ALRTW")} AS pattern
    FROM images JOIN finger_labels USING (image_id)
), pairs AS (
    SELECT a.pattern, a.image_id = b.image_id AS itself, a.finger_id = b.finger_id AS genuine,
           a.pattern = b.pattern OR 'unknown' IN (a.pattern, b.pattern) AS searched
    FROM prints a, prints b
)
SELECT pattern AS pattern_class, count(*) FILTER (itself) AS images,
       count(*) FILTER (NOT itself) AS pairs,
       count(*) FILTER (searched AND NOT itself) AS searched_pairs,
       count(*) FILTER (genuine AND NOT itself) AS genuine_pairs,
       count(*) FILTER (genuine AND NOT searched) AS lost_pairs
FROM pairs GROUP BY ALL
"""

QUALITY_REJECT_CURVE = f"""WITH {LABELLED_CTE}, {MINUTIAE_CTE}, grades AS (
    SELECT image_id, (
        SELECT count(*) FROM minutiae m WHERE m.template_id = t.template_id AND quality >= 50) AS n
    FROM templates t
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY extracted_at DESC, template_id) = 1
), graded AS (
    SELECT score, least(coalesce(p.n, 0), coalesce(g.n, 0)) AS grade
    FROM labelled
    LEFT JOIN grades p ON p.image_id = probe_id LEFT JOIN grades g ON g.image_id = gallery_id
    WHERE genuine
)
SELECT bar::INT AS min_grade, count(*) FILTER (grade >= bar) AS kept_pairs,
       count(*) FILTER (grade < bar) AS refused_pairs,
       avg((score < 40)::INT) FILTER (grade >= bar) AS false_non_match_rate
FROM range(0, 51, 5) steps(bar) LEFT JOIN graded ON true GROUP BY bar
"""
