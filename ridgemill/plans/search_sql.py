"""DuckDB reference queries for the search jobs."""

from ridgemill.plans.matching_sql import PAIR_ID_COLUMNS, SCORED_CTE, all_pairs_cte
from ridgemill.plans.templates_sql import EDGES_CTE, map_values

DECIDED_CTE = f"""
pairs AS (
    SELECT DISTINCT probe_template_id AS p, claimed_template_id AS g FROM verify_requests
    WHERE p IN (SELECT template_id FROM templates) AND g IN (SELECT template_id FROM templates)
), {SCORED_CTE}, decided AS (
    SELECT DISTINCT r.*, score,
           CASE WHEN score >= 30 THEN 'accept' WHEN score < 30 THEN 'reject' ELSE 'unknown' END
               AS decision
    FROM verify_requests r LEFT JOIN scored ON p = probe_template_id AND g = claimed_template_id
)"""

VERIFY_PAIRS = f"WITH {DECIDED_CTE} SELECT request_id, score, decision FROM decided"

ALIGN_PAIRS = f"""WITH {DECIDED_CTE}, best AS (
    SELECT p, g, r, count(*) AS support FROM hits, range(-179, 181) rotations(r)
    WHERE (turn - r + 725) % 360 <= 10
    GROUP BY p, g, r
    QUALIFY row_number() OVER (PARTITION BY p, g ORDER BY support DESC, abs(r), r DESC) = 1
)
SELECT p AS probe_template_id, g AS claimed_template_id, score, r::INT AS rotation,
       coalesce(support, 0)::INT AS consistent
FROM scored LEFT JOIN best USING (p, g)
"""

IDENTIFY_PROBES = f"""WITH {all_pairs_cte()}
SELECT p AS probe_template_id,
       (row_number() OVER (PARTITION BY p ORDER BY max(score) DESC, gallery_id))::INT AS place,
       gallery_id, max(score) AS score
FROM scored WHERE probe_id <> gallery_id GROUP BY p, gallery_id QUALIFY place <= 5
"""

CASCADE_IDENTIFY = f"""WITH {all_pairs_cte()}, maps AS (
    SELECT template_id, {map_values("dm", -1, 15)} AS blocks FROM templates WHERE blocks IS NOT NULL
), shortlist AS (
    SELECT p, g, score, list_sum(list_transform(list_zip(a.blocks, b.blocks), lambda v: CASE
        WHEN v[1] = v[2] THEN 0 WHEN v[1] = -1 OR v[2] = -1 THEN 4
        ELSE least(abs(v[1] - v[2]), 16 - abs(v[1] - v[2])) END))::INT AS map_distance
    FROM scored JOIN maps a ON a.template_id = p JOIN maps b ON b.template_id = g
    WHERE probe_id <> gallery_id
    QUALIFY row_number() OVER (PARTITION BY p ORDER BY map_distance, g) <= 20
)
SELECT {PAIR_ID_COLUMNS}, map_distance, score,
       (row_number() OVER (PARTITION BY p ORDER BY score DESC, map_distance, g))::INT AS place
FROM shortlist
"""

MATCH_BLOCKED = f"""WITH {all_pairs_cte()}, gallery AS (
    SELECT template_id FROM sets WHERE group_name = 'gallery'
), uncommon AS (
    SELECT *, count(*) OVER (PARTITION BY length_class, bin_a, bin_b) AS holders
    FROM features JOIN gallery USING (template_id)
    QUALIFY holders <= 5 OR holders * 100 <= 3 * (SELECT count(*) FROM gallery)
)
SELECT {PAIR_ID_COLUMNS}, count(*)::INT AS shared_features, score
FROM features a JOIN uncommon b USING (length_class, bin_a, bin_b)
JOIN scored ON p = a.template_id AND g = b.template_id
GROUP BY p, g, score HAVING shared_features >= 6
"""

# Ground-truth pairs for approximate identification.
ALL_STRONG_MATCHES = f"""WITH {EDGES_CTE}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY group_name, template_id) AS n
    FROM edges JOIN (SELECT DISTINCT group_name, template_id FROM group_members) USING (template_id)
    QUALIFY n BETWEEN 20 AND 500
), widened AS (
    SELECT * REPLACE ((angle_a + 360 + unnest(range(-11, 12))) % 360 AS angle_a)
    FROM sized WHERE group_name = 'audit'
)
SELECT a.template_id AS probe_template_id, b.template_id AS gallery_template_id,
       count(*)::INT AS score
FROM widened a JOIN sized b USING (length_class, angle_a)
WHERE b.group_name = 'gallery' AND (a.angle_b - b.angle_b + 371) % 360 <= 22
GROUP BY a.template_id, b.template_id, a.n, b.n HAVING score * 100 >= 40 * greatest(a.n, b.n)
"""

# Ground-truth pairs for duplicate enrolment detection.
ALL_SIMILAR_TEMPLATES = f"""WITH {EDGES_CTE}, held AS (
    SELECT features.*, image_id, count(*) OVER (PARTITION BY template_id) AS n
    FROM features JOIN templates USING (template_id) QUALIFY n >= 20
)
SELECT a.template_id AS template_a, b.template_id AS template_b,
       count(*) / (a.n + b.n - count(*)) AS similarity, a.image_id = b.image_id AS same_image
FROM held a JOIN held b USING (length_class, bin_a, bin_b)
WHERE a.template_id < b.template_id
GROUP BY template_a, template_b, a.n, b.n, same_image HAVING similarity >= 0.2
"""
