"""DuckDB reference queries for the template jobs."""


def map_values(column: str, min_value: int, max_value: int) -> str:
    """Return SQL that parses a block map into a list of 256 values, or null if it is invalid."""
    return rf"""list_filter(
        [list_transform(regexp_extract_all({column}, '\S+'), lambda token:
            CASE WHEN regexp_full_match(token, '[+-]?\d+') THEN try_cast(token AS INT) END)],
        lambda found: len(found) = 256
            AND len(list_filter(found, lambda v: v BETWEEN {min_value} AND {max_value})) = 256)[1]"""


def code_or_unknown(column: str, valid_codes: str) -> str:
    code = f"upper(trim({column}, ' '))"
    return f"CASE WHEN {code} IN {tuple(valid_codes)} THEN {code} ELSE 'unknown' END"


CLASSES_CTE = f"""
classes AS (
    SELECT template_id, {code_or_unknown("pattern_class", "ALRTW")} AS pattern_class
    FROM templates LEFT JOIN images USING (image_id)
)"""

MINUTIAE_CTE = r"""
minutiae AS (
    SELECT template_id, min(line_no)::INT AS line_no,
           n[1]::INT AS x, n[2]::INT AS y, n[3]::INT AS theta, n[4]::INT AS quality
    FROM (
        SELECT template_id, generate_subscripts(string_split(xyt, e'\n'), 1) AS line_no,
               regexp_extract_all(unnest(string_split(xyt, e'\n')), '[^ \t\r]+') AS n
        FROM templates)
    WHERE regexp_full_match(array_to_string(n, ' '), '\d{1,4} \d{1,4} \d{1,4} \d{1,4}')
    GROUP BY ALL
)"""

EDGES_CTE = f"""{MINUTIAE_CTE}, edges AS (
    SELECT template_id, a.line_no AS line_a, b.line_no AS line_b,
           floor(sqrt((b.x - a.x) ** 2 + (b.y - a.y) ** 2) / 6)::INT AS length_class,
           round(degrees(atan2(b.y - a.y, b.x - a.x)))::INT AS direction,
           (direction - a.theta + 36000) % 360 AS angle_a,
           (direction - b.theta + 36000) % 360 AS angle_b
    FROM minutiae a JOIN minutiae b USING (template_id)
    WHERE (a.x, a.y) < (b.x, b.y) AND (b.x - a.x) ** 2 + (b.y - a.y) ** 2 <= 75 * 75
), features AS (
    SELECT template_id, length_class, angle_a // 12 AS bin_a, angle_b // 12 AS bin_b,
           count(*) AS edges
    FROM edges GROUP BY ALL
)"""

PARSE_MINUTIAE = f"WITH {MINUTIAE_CTE} FROM minutiae"

MINUTIA_EDGES = f"WITH {EDGES_CTE} FROM edges"

EDGE_FEATURE_INDEX = f"""WITH {EDGES_CTE}
SELECT length_class, bin_a, bin_b, sum(edges)::BIGINT AS edges, count(*) AS holders,
       ln((SELECT count(DISTINCT template_id) FROM features) / count(*)) AS weight
FROM features GROUP BY length_class, bin_a, bin_b
"""

RENDER_CLEAN_TEMPLATES = rf"""WITH {MINUTIAE_CTE}, kept AS (
    FROM minutiae JOIN (SELECT template_id, {map_values("qm", 0, 4)} AS blocks FROM templates)
        USING (template_id)
    WHERE quality >= 20
      AND (blocks IS NULL OR x >= 512 OR y >= 512 OR blocks[16 * (y // 32) + x // 32 + 1] >= 2)
    QUALIFY row_number() OVER (PARTITION BY template_id ORDER BY quality DESC, x, y, theta) <= 40
), rendered AS (
    SELECT template_id, count(*) AS lines, string_agg(
        concat_ws(' ', x, y, theta, quality) || e'\n', '' ORDER BY x, y, theta, quality) AS text
    FROM kept GROUP BY ALL
)
SELECT template_id, coalesce(text, '') AS xyt, coalesce(lines, 0)::INT AS kept,
       (SELECT count(*) FROM minutiae m WHERE m.template_id = t.template_id)::INT - kept AS dropped
FROM templates t LEFT JOIN rendered USING (template_id)
"""

TEMPLATE_QUALITY = f"""WITH {MINUTIAE_CTE}, found AS (
    SELECT template_id, count(*) AS points, avg(quality) AS mean_quality FROM minutiae GROUP BY ALL
)
SELECT template_id, coalesce(points, 0)::INT AS minutiae, mean_quality,
       len(list_filter({map_values("qm", 0, 4)}, lambda v: v >= 3))::INT AS good_blocks,
       list_sum({map_values("lcm", 0, 1)})::INT AS low_contrast_blocks,
       list_sum({map_values("lfm", 0, 1)})::INT AS low_flow_blocks,
       list_sum({map_values("hcm", 0, 1)})::INT AS high_curve_blocks,
       minutiae < 30 OR coalesce(good_blocks < 90, true) AS rescan
FROM templates LEFT JOIN found USING (template_id)
"""

SINGULAR_POINTS = f"""
WITH squares AS (
    SELECT template_id, r::INT AS block_row, c::INT AS block_col,
           list_transform([1, 2, 18, 17, 1], lambda corner: blocks[16 * r + c + corner]) AS walk
    FROM (SELECT template_id, {map_values("dm", -1, 15)} AS blocks FROM templates),
         range(15) block_rows(r), range(15) block_cols(c)
    WHERE blocks IS NOT NULL
)
SELECT template_id, block_row, block_col,
       CASE list_sum(list_transform([1, 2, 3, 4], lambda i: (walk[i + 1] - walk[i] + 24) % 16 - 8))
           WHEN 16 THEN 'core' WHEN -16 THEN 'delta' END AS kind
FROM squares WHERE NOT list_contains(walk, -1) AND kind IS NOT NULL
"""

MINUTIA_DENSITY_BY_CLASS = rf"""WITH {CLASSES_CTE}, typed AS (
    SELECT DISTINCT template_id, regexp_extract(line, '^\d+')::INT AS x,
           regexp_extract(line, ',(\d+)', 1)::INT AS y, right(line, 1) AS letter
    FROM (
        SELECT template_id, trim(unnest(string_split(min_text, e'\n')), e' \t\r') AS line
        FROM templates)
    WHERE regexp_full_match(line, '\d{{1,4}},\d{{1,4}}:[EB]')
)
SELECT pattern_class, y // 32 AS block_row, x // 32 AS block_col,
       count(*) FILTER (letter = 'E') AS endings, count(*) FILTER (letter = 'B') AS forks,
       count(*) / sum(count(*)) OVER (PARTITION BY pattern_class) AS class_share
FROM typed JOIN classes USING (template_id) GROUP BY pattern_class, block_row, block_col
"""
