"""DuckDB reference queries for the score cell jobs."""

from ridgemill.plans.matching_sql import all_pairs_cte

_DECODED_CTE = """
decoded AS (
    SELECT row_key, written_at, try(decode(probe_cell)) AS probe_id,
           try(decode(gallery_cell)) AS gallery_id,
           CASE WHEN octet_length(score_cell) = 4 THEN score_cell::BIT::INT END AS score
    FROM score_cells
)"""

REPORT_TOP_SCORES = f"""WITH {_DECODED_CTE}
SELECT (row_number() OVER (ORDER BY score DESC, probe_id, gallery_id))::INT AS place,
       probe_id AS probe, gallery_id AS gallery, score
FROM decoded WHERE probe_id IS NOT NULL AND gallery_id IS NOT NULL AND score IS NOT NULL
QUALIFY place <= 10
"""

DECODE_SCORE_CELLS = f"""WITH {_DECODED_CTE}
SELECT lower(hex(row_key)) AS row_key_hex, probe_id, gallery_id, score,
       CASE WHEN probe_id IS NULL THEN 'bad_probe' WHEN gallery_id IS NULL THEN 'bad_gallery'
            WHEN score IS NULL THEN 'bad_score' ELSE 'ok' END AS status
FROM decoded
"""

ENCODE_SCORE_CELLS = """
FROM (
    SELECT score_id AS row_key, unnest(['probeId', 'galleryId', 'score']) AS qualifier,
           unnest([lower(hex(probe_id)), lower(hex(gallery_id)),
                   printf('%08x', score::BIGINT & 4294967295)]) AS value_hex,
           scored_at AS written_at
    FROM score_history)
WHERE value_hex IS NOT NULL
"""

MERGE_LATEST_SCORES = f"""WITH {_DECODED_CTE}, latest AS (
    FROM (
        SELECT probe_id, gallery_id, score, scored_at, false AS is_new FROM score_history
        UNION ALL SELECT probe_id, gallery_id, score, written_at, true FROM decoded)
    WHERE probe_id IS NOT NULL AND gallery_id IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY probe_id, gallery_id, is_new ORDER BY scored_at DESC, score DESC) = 1
)
SELECT probe_id, gallery_id, score, scored_at,
       CASE WHEN NOT is_new THEN 'kept' WHEN lead(score) OVER pair IS NULL THEN 'inserted'
            WHEN lead(score) OVER pair = score THEN 'confirmed' ELSE 'updated' END AS outcome
FROM latest
WINDOW pair AS (PARTITION BY probe_id, gallery_id ORDER BY scored_at DESC, is_new DESC)
QUALIFY row_number() OVER pair = 1
"""

PUBLISH_MATCH_CELLS = f"""WITH {all_pairs_cte()}
SELECT row_number() OVER (ORDER BY score DESC, probe_id, gallery_id)::INT AS place,
       probe_id AS probe, gallery_id AS gallery, score,
       count(*) OVER () AS stored_rows, sum(score) OVER ()::BIGINT AS score_sum
FROM scored QUALIFY place <= 10
"""
