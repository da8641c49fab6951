"""DuckDB SQL reference queries for the rekeying and nested record jobs."""

REKEY_RETRIED_TEMPLATES = """
SELECT template_id AS old_template_id, md5(image_id) AS new_template_id,
       row_number() OVER (
           PARTITION BY image_id ORDER BY xyt IS NULL, extracted_at DESC, template_id) = 1 AS kept,
       (SELECT count(DISTINCT group_name) FROM group_members JOIN templates s USING (template_id)
        WHERE s.image_id = t.image_id) AS group_count
FROM templates t
"""

FLATTEN_GROUP_RECORDS = """
SELECT member_id, group_name, m.template_id, unnest(template_copy.image),
       CASE WHEN template_copy IS NULL THEN 'no_copy' WHEN t.template_id IS NULL THEN 'orphan'
            WHEN template_copy.xyt IS DISTINCT FROM t.xyt THEN 'stale' ELSE 'current' END
           AS copy_state
FROM group_members m LEFT JOIN templates t ON t.template_id = m.template_id
WHERE group_name IN ('probe', 'gallery')
"""

NEST_SCORE_RECORDS = """
WITH records AS (
    SELECT image_id, {
        'template_id': (
            SELECT template_id FROM templates t WHERE t.image_id = i.image_id
            ORDER BY extracted_at DESC, template_id LIMIT 1),
        'image': {
            'image_id': image_id, 'gender': gender, 'pattern_class': pattern_class,
            'png_md5': md5(png)}
    } AS record
    FROM images i
)
SELECT score_id, score, p.record AS probe, g.record AS gallery
FROM score_history
LEFT JOIN records p ON p.image_id = probe_id
LEFT JOIN records g ON g.image_id = gallery_id
"""

# Expected result of deserialising the packed cells.
PACKED_CONTENTS = """
SELECT template_id, i.image_id IS NOT NULL AS has_image, history, xyt, extracted_at,
       md5(brw) AS brw_md5, md5(png) AS png_md5
FROM templates t LEFT JOIN images i ON i.image_id = t.image_id
"""
