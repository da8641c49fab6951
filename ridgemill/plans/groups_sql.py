"""DuckDB reference queries for the group jobs."""

from ridgemill.plans.templates_sql import CLASSES_CTE, MINUTIAE_CTE

_GROUP_FRACTIONS = (
    "(VALUES ('probe', 0.001), ('gallery', 0.01)) fractions(group_name, fraction)"
)

SAMPLED_CTE = f"""
drawn AS (
    SELECT group_name, template_id, image_id FROM templates, {_GROUP_FRACTIONS}
    WHERE ('0x' || md5(group_name || ':' || template_id)[:8])::BIGINT < fraction * 4294967296
)"""

DRAW_GROUPS = f"WITH {SAMPLED_CTE} SELECT *, md5(md5(template_id) || group_name) AS member_id FROM drawn"

DRAW_EXACT_GROUPS = f"""
SELECT group_name, template_id, image_id, row_number() OVER (
    PARTITION BY group_name ORDER BY md5(group_name || ':' || template_id), template_id) AS place
FROM templates, {_GROUP_FRACTIONS}
QUALIFY place <= ceil(fraction * (SELECT count(*) FROM templates))
"""

DRAW_BALANCED_GALLERY = f"""WITH {CLASSES_CTE}, drawn AS (
    SELECT *, count(*) OVER (PARTITION BY pattern_class) AS class_size
    FROM classes WHERE pattern_class <> 'unknown'
    QUALIFY row_number() OVER (
        PARTITION BY pattern_class ORDER BY md5('gallery:' || template_id), template_id
    ) <= ceil((SELECT count(*) FROM templates) / 500)
)
SELECT template_id, pattern_class, class_size / count(*) OVER (PARTITION BY pattern_class) AS weight
FROM drawn
"""

APPEND_MATED_GROUPS = f"""WITH {MINUTIAE_CTE}, prints AS (
    FROM (SELECT template_id, count(*) FILTER (quality >= 50) AS grade FROM minutiae GROUP BY ALL)
    JOIN templates USING (template_id) JOIN finger_labels USING (image_id)
    QUALIFY row_number() OVER (
        PARTITION BY image_id ORDER BY grade DESC, extracted_at DESC, template_id) = 1
)
SELECT template_id,
       CASE row_number() OVER (
           PARTITION BY finger_id ORDER BY grade DESC, extracted_at DESC, template_id)
       WHEN 1 THEN 'mated_gallery' ELSE 'mated_probe' END AS group_name,
       image_id, finger_id
FROM prints
"""

GROUP_OVERLAP = """
WITH sets AS (SELECT group_name, list(DISTINCT template_id) AS ids FROM group_members GROUP BY ALL)
SELECT a.group_name AS group_a, b.group_name AS group_b, len(a.ids) AS size_a, len(b.ids) AS size_b,
       len(list_intersect(a.ids, b.ids)) AS shared,
       shared / len(list_distinct(a.ids || b.ids)) AS overlap_share
FROM sets a JOIN sets b ON a.group_name < b.group_name
"""

PLAN_PAIR_COUNTS = """
WITH sets AS (
    SELECT DISTINCT group_name, template_id, image_id
    FROM group_members JOIN templates USING (template_id)
)
SELECT run_id, count(DISTINCT p.template_id) AS probe_templates,
       count(DISTINCT g.template_id) AS gallery_templates,
       count(p.template_id || g.template_id) AS pairs,
       count(*) FILTER (p.template_id = g.template_id) AS self_pairs,
       count(*) FILTER (p.image_id = g.image_id) AS same_image_pairs
FROM match_runs
LEFT JOIN sets p ON p.group_name = probe_name
LEFT JOIN sets g ON g.group_name = gallery_name
GROUP BY ALL
"""
