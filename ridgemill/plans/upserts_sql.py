"""DuckDB SQL equivalents of the upsert and chunked write jobs."""

from ridgemill.plans.intake_sql import decode_utf8_lenient

_WRITES_CTE = """
writes AS (
    SELECT DISTINCT image_id, put_at AS written_at, put_id, position,
           lower(cell.qualifier) AS qualifier, cell.cell_value AS content
    FROM (
        SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position FROM image_puts)
    WHERE lower(cell.qualifier) IN ('gender', 'class', 'history', 'png')
      AND regexp_full_match(cell.qualifier, '[A-Za-z]+') AND content IS NOT NULL
    UNION ALL
    SELECT image_id, loaded_at, NULL, 0, unnest(['gender', 'class', 'history', 'png']),
           unnest([encode(gender), encode(pattern_class), encode(history), png])
    FROM images
)"""

_NEWEST_FIRST = "written_at DESC, put_id DESC NULLS LAST"

_COLUMNS = f"""image_id,
       any_value({decode_utf8_lenient("content")}) FILTER (qualifier = 'gender') AS gender,
       any_value({decode_utf8_lenient("content")}) FILTER (qualifier = 'class') AS pattern_class,
       any_value({decode_utf8_lenient("content")}) FILTER (qualifier = 'history') AS history,
       any_value(md5(content)) FILTER (qualifier = 'png') AS png_md5"""

UPSERT_IMAGE_CELLS = f"""WITH {_WRITES_CTE}, winners AS (
    SELECT *, max(written_at) OVER (PARTITION BY image_id) AS updated_at FROM writes
    QUALIFY row_number() OVER (
        PARTITION BY image_id, qualifier ORDER BY content IS NULL, {_NEWEST_FIRST}, position DESC
    ) = 1
)
SELECT {_COLUMNS}, updated_at FROM winners GROUP BY image_id, updated_at
"""

UPSERT_IMAGE_ROWS = f"""WITH {_WRITES_CTE}, winners AS (
    FROM writes
    QUALIFY rank() OVER (PARTITION BY image_id ORDER BY {_NEWEST_FIRST}) = 1
        AND position = max(position) OVER (PARTITION BY image_id, put_id, qualifier)
)
SELECT {_COLUMNS}, written_at AS updated_at, put_id FROM winners
GROUP BY image_id, written_at, put_id
"""

WRITE_PUT_CHUNKS = """
WITH numbered AS (
    SELECT *, (row_number() OVER (ORDER BY put_id) - 1) // 500 AS chunk_no
    FROM (SELECT DISTINCT put_id, image_id, coalesce(len(cells), 0) AS size FROM image_puts)
)
SELECT chunk_no, min(put_id) AS first_put_id, max(put_id) AS last_put_id, count(*)::INT AS puts,
       count(DISTINCT image_id)::INT AS images, sum(size)::BIGINT AS cells
FROM numbered GROUP BY ALL
"""
