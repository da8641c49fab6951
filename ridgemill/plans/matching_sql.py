"""DuckDB SQL reference queries for the matching jobs. Edges are compared without binning."""

from ridgemill.plans.templates_sql import CLASSES_CTE, EDGES_CTE

# Adds a score to each row of the "pairs" relation, which holds distinct template id pairs (p, g).
SCORED_CTE = f"""{EDGES_CTE}, probe_edges AS MATERIALIZED (
    SELECT p, g, edges.* FROM pairs JOIN edges ON template_id = p
), hits AS (
    SELECT p, g, b.direction - a.direction AS turn
    FROM probe_edges a JOIN edges b ON b.template_id = g AND b.length_class = a.length_class
    WHERE (a.angle_a - b.angle_a + 371) % 360 <= 22 AND (a.angle_b - b.angle_b + 371) % 360 <= 22
), scored AS (
    SELECT pairs.*, count(turn)::INT AS score FROM pairs LEFT JOIN hits USING (p, g) GROUP BY ALL
)"""


def all_pairs_cte(members: str = "group_members") -> str:
    return f"""
sets AS (
    SELECT DISTINCT group_name, template_id, t.image_id
    FROM {members} JOIN templates t USING (template_id)
), pairs AS (
    SELECT a.template_id AS p, b.template_id AS g, a.image_id AS probe_id, b.image_id AS gallery_id
    FROM sets a, sets b WHERE a.group_name = 'probe' AND b.group_name = 'gallery'
), {SCORED_CTE}"""


PAIR_ID_COLUMNS = "p AS probe_template_id, g AS gallery_template_id"

MATCH_PROBE_GALLERY = f"WITH {all_pairs_cte()} SELECT {PAIR_ID_COLUMNS}, probe_id, gallery_id, score FROM scored"

PAIRS_WITH_EVIDENCE = f"""WITH {all_pairs_cte()}
SELECT {PAIR_ID_COLUMNS}, count(*)::INT AS score,
       sqrt(avg(cos(radians(turn))) ** 2 + avg(sin(radians(turn))) ** 2) AS turn_agreement
FROM hits GROUP BY p, g
"""
MATCH_EDGE_TABLES = f"{PAIRS_WITH_EVIDENCE} HAVING count(*) >= 30"

MATCH_WITHIN_CLASS = f"""WITH {all_pairs_cte()}, {CLASSES_CTE}
SELECT {PAIR_ID_COLUMNS}, a.pattern_class AS probe_class, b.pattern_class AS gallery_class, score
FROM scored JOIN classes a ON a.template_id = p JOIN classes b ON b.template_id = g
WHERE probe_class = gallery_class OR 'unknown' IN (probe_class, gallery_class)
"""

MATCH_NEW_MEMBERS = f"""WITH {all_pairs_cte()}, ages AS (
    SELECT group_name, template_id, min(added_at) >= '2025-11-01' AS is_new
    FROM group_members GROUP BY ALL
)
SELECT {PAIR_ID_COLUMNS}, CASE WHEN NOT b.is_new THEN 'new_probe' WHEN NOT a.is_new THEN 'new_gallery'
                   ELSE 'both' END AS cause, score
FROM scored
JOIN ages a ON a.template_id = p AND a.group_name = 'probe'
JOIN ages b ON b.template_id = g AND b.group_name = 'gallery'
WHERE a.is_new OR b.is_new
"""

# Reference query for the default custom scorer, excluding its failure messages.
OVERLAY_SCORES = rf"""WITH {all_pairs_cte()}, lines AS (
    SELECT template_id, line_no, try_cast(n AS INT[]) AS m,
           regexp_full_match(array_to_string(n, ' '), '\d{{1,4}}( \d{{1,4}}){{3}}') AS sound
    FROM (
        SELECT template_id, generate_subscripts(string_split(xyt, e'\n'), 1) AS line_no,
               regexp_extract_all(unnest(string_split(xyt, e'\n')), '[^ \t\r]+') AS n
        FROM templates)
    WHERE len(n) > 0
), broken AS (
    SELECT template_id FROM lines WHERE NOT sound
    UNION SELECT template_id FROM templates WHERE xyt IS NULL
), overlaid AS (
    SELECT p, g, count(DISTINCT a.line_no) AS coinciding
    FROM pairs JOIN lines a ON a.template_id = p JOIN lines b ON b.template_id = g
    WHERE (a.m[1] - b.m[1]) ** 2 + (a.m[2] - b.m[2]) ** 2 <= 400
      AND (a.m[3] - b.m[3] + 36020) % 360 <= 40
    GROUP BY ALL
)
SELECT {PAIR_ID_COLUMNS}, CASE WHEN NOT failed THEN coalesce(coinciding, 0)::INT END AS score, failed
FROM (SELECT *, p IN (FROM broken) OR g IN (FROM broken) AS failed FROM pairs)
LEFT JOIN overlaid USING (p, g)
"""

MATCH_DENSE_VECTORS = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
)
SELECT p.vec_id AS probe_id, g.vec_id AS gallery_id, list_dot_product(p.v, g.v) AS score
FROM vectors p, vectors g
WHERE ('0x' || md5('probe:' || p.vec_id)[:8])::BIGINT < 0.01 * 4294967296
  AND ('0x' || md5('gallery:' || g.vec_id)[:8])::BIGINT < 0.1 * 4294967296
"""
