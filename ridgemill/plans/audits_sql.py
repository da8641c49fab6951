"""DuckDB reference queries for the audit jobs."""

INSPECT_IMAGE_TABLE = """
SELECT (row_number() OVER (ORDER BY image_id))::INT AS place, image_id,
       count(*) OVER () AS total_images
FROM images QUALIFY place <= 10
"""

STAGE_COUNTS = """
WITH stages(stage, table_rows, images_reached) AS (
    SELECT 'images', count(*), count(*) FROM images
    UNION ALL
    SELECT 'templates', (SELECT count(*) FROM templates), count(*) FROM images
    WHERE image_id IN (SELECT image_id FROM templates)
    UNION ALL
    SELECT 'group_members', (SELECT count(*) FROM group_members), count(*) FROM images
    WHERE image_id IN (SELECT image_id FROM templates JOIN group_members USING (template_id))
    UNION ALL
    SELECT 'score_history', (SELECT count(*) FROM score_history), count(*) FROM images
    WHERE image_id IN (
        SELECT unnest([probe_id, gallery_id]) FROM score_history WHERE score IS NOT NULL)
)
SELECT *, (SELECT count(*) FROM images) - images_reached AS images_left FROM stages
"""

REFERENCE_AUDIT = """
WITH to_images(link_name, missing_id) AS (
    SELECT 'templates.image_id', image_id FROM templates
    UNION ALL SELECT 'score_history.probe_id', probe_id FROM score_history
    UNION ALL SELECT 'score_history.gallery_id', gallery_id FROM score_history
    UNION ALL SELECT 'finger_labels.image_id', image_id FROM finger_labels
), dangling AS (
    FROM to_images ANTI JOIN images ON missing_id = image_id WHERE missing_id IS NOT NULL
    UNION ALL
    SELECT 'group_members.template_id', template_id
    FROM group_members ANTI JOIN templates USING (template_id)
)
SELECT *, count(*) AS referring_rows FROM dangling GROUP BY ALL
"""

DUPLICATE_SCANS = """
WITH pictures AS (
    SELECT 'stored' AS origin, image_id AS picture_key, png, image_id, loaded_at FROM images
    UNION ALL
    SELECT 'file', file_path, file_bytes, NULL, NULL FROM scan_files WHERE file_path ILIKE '%.png'
)
SELECT origin, picture_key, md5(png) AS png_md5, count(*) OVER (PARTITION BY png) AS copies,
       first_value(image_id) OVER (PARTITION BY png ORDER BY loaded_at NULLS LAST, image_id)
           AS first_image_id
FROM pictures WHERE octet_length(png) > 0 QUALIFY copies > 1
"""
