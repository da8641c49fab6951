"""DuckDB reference queries for the maintenance jobs."""

from ridgemill.plans.matching_sql import all_pairs_cte

_OLD_GALLERY = """(
    SELECT template_id, if(group_name = 'probe', 'probe', 'gallery') AS group_name
    FROM group_members WHERE group_name IN ('probe', 'gallery_old'))"""
_TOTALS = "SELECT count(*) AS n, coalesce(sum(score), 0)::BIGINT AS total FROM scored"

REPLACE_SCORE_TABLE = f"""
WITH held AS (
    SELECT 'empty' AS state, 0 AS n, 0 AS total
    UNION ALL SELECT 'first', * FROM (WITH {all_pairs_cte()} {_TOTALS})
    UNION ALL SELECT 'second', * FROM (WITH {all_pairs_cte(_OLD_GALLERY)} {_TOTALS})
), steps(step, action, state) AS (
    VALUES (1, 'create', 'empty'), (2, 'replace', 'first'), (3, 'replace', 'first'),
           (4, 'create', 'first'), (5, 'replace', 'second'), (6, 'drop', NULL), (7, 'drop', NULL)
)
SELECT step, action, state IS NOT NULL AS table_exists, n AS table_rows, total AS score_sum,
       coalesce(n, 0) AS rows_on_disk
FROM steps LEFT JOIN held USING (state)
"""

PURGE_EXPIRED_IMAGES = """
WITH refers(table_name, row_key, image) AS (
    SELECT 'images', image_id, encode(image_id) FROM images
    UNION ALL SELECT 'templates', template_id, encode(image_id) FROM templates
    UNION ALL SELECT 'finger_labels', image_id, encode(image_id) FROM finger_labels
    UNION ALL SELECT 'group_members', member_id,
                     encode(unnest([image_id, template_copy.image.image_id]))
              FROM group_members LEFT JOIN templates USING (template_id)
    UNION ALL SELECT 'score_history', score_id, encode(unnest([probe_id, gallery_id]))
              FROM score_history
    UNION ALL SELECT 'score_cells', lower(hex(row_key)), unnest([probe_cell, gallery_cell])
              FROM score_cells
)
SELECT table_name, row_key, min(image_id) AS image_id
FROM refers JOIN images ON image = encode(image_id)
WHERE loaded_at < '2025-02-01' GROUP BY ALL
"""
