"""DuckDB SQL reference queries for the ingestion jobs."""

# Matches, in hex, a complete UTF-8 sequence, the longest valid prefix of one, or a single byte.
_UTF8_SEQUENCE_PATTERN = (
    "(?:C[2-9A-F]|D.)[89AB]."
    "|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?"
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}"
    "|.."
)


def decode_utf8_lenient(blob: str) -> str:
    return f"""coalesce(try(decode({blob})), array_to_string(list_transform(
        regexp_extract_all(hex({blob}), '{_UTF8_SEQUENCE_PATTERN}'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))"""


SIDECARS_CTE = rf"""
sidecars AS (
    SELECT file_path, modified_at, file_bytes, left(file_path, -4) AS stem,
           v[1] AS gender, v[2] AS pattern_class, v[3] AS history
    FROM (
        SELECT *, list_transform(
            string_split({decode_utf8_lenient("file_bytes")}, e'\n'),
            lambda line: nullif(trim(string_split(line, ': ')[2], e' \t\r'), '')) AS v
        FROM scan_files WHERE file_path LIKE '%.txt')
), complete AS (
    SELECT p.file_path AS png_path, s.file_path AS sidecar_path, gender, pattern_class, history,
           md5(p.file_bytes) AS png_md5, greatest(p.modified_at, s.modified_at) AS ready_at
    FROM sidecars s JOIN scan_files p ON p.file_path = s.stem || '.png'
    WHERE gender IS NOT NULL AND pattern_class IS NOT NULL AND history IS NOT NULL
)"""

_ENTRIES_CTE = """
entries AS (
    SELECT manifest_path, line_no, tokens, rtrim(regexp_replace(
        array_to_string(string_split(manifest_path, '/')[:-3], '/') || '/' || tokens[-1],
        '/+', '/', 'g'), '/') AS file_path
    FROM (
        SELECT *, list_filter(string_split(line_text, ' '), lambda token: token <> '') AS tokens
        FROM manifest_lines)
    WHERE len(tokens) > 0
)"""

_LOADED_CTE = f"""{_ENTRIES_CTE}, {SIDECARS_CTE}, loaded AS (
    FROM complete
    WHERE png_path IN (SELECT file_path FROM entries)
      AND sidecar_path IN (SELECT file_path FROM entries)
)"""

LOAD_IMAGES = f"""WITH {_LOADED_CTE}
SELECT png_path, md5(png_path) AS image_id, gender, pattern_class, history, png_md5 FROM loaded
"""

LOAD_LATE_FILES = f"""WITH {_LOADED_CTE}
SELECT png_path, gender, pattern_class, history,
       CASE WHEN ready_at < '2025-08-01' THEN 1 WHEN ready_at < '2025-09-01' THEN 2
            WHEN ready_at < '2025-10-01' THEN 3 ELSE 4 END AS load_round
FROM loaded
"""

LOAD_REJECTS = f"""WITH {_LOADED_CTE}
SELECT stem, CASE
    WHEN stem || '.png' NOT IN (SELECT file_path FROM entries) THEN 'picture_not_listed'
    WHEN stem || '.txt' NOT IN (SELECT file_path FROM entries) THEN 'sidecar_not_listed'
    WHEN stem || '.png' NOT IN (SELECT file_path FROM scan_files) THEN 'picture_missing'
    WHEN stem || '.txt' NOT IN (SELECT file_path FROM scan_files) THEN 'sidecar_missing'
    ELSE 'bad_sidecar' END AS reason
FROM (
    SELECT DISTINCT left(file_path, -4) AS stem FROM entries
    WHERE right(file_path, 4) IN ('.png', '.txt'))
WHERE stem || '.png' NOT IN (SELECT png_path FROM loaded)
"""

MANIFEST_INTEGRITY = f"""WITH {_ENTRIES_CTE}
SELECT manifest_path, line_no, file_path, CASE
    WHEN file_bytes IS NULL THEN 'missing'
    WHEN len(tokens) < 2 OR NOT regexp_full_match(tokens[1], '[0-9a-fA-F]{{32}}') THEN 'no_digest'
    WHEN lower(tokens[1]) = md5(file_bytes) THEN 'ok'
    ELSE 'mismatch' END AS status, md5(file_bytes) AS actual_md5
FROM entries LEFT JOIN scan_files USING (file_path)
"""

UNLISTED_FILES = f"""WITH {_ENTRIES_CTE}
SELECT file_path, octet_length(file_bytes) AS size_bytes, md5(file_bytes) AS file_md5, modified_at
FROM scan_files ANTI JOIN entries USING (file_path)
"""

SIDECAR_VALIDATION = f"""WITH {SIDECARS_CTE}
SELECT file_path, gender, pattern_class, history, CASE
    WHEN try(decode(file_bytes)) IS NULL THEN 'bad_encoding'
    WHEN gender IS NULL OR pattern_class IS NULL OR history IS NULL THEN 'incomplete'
    WHEN upper(gender) NOT IN ('M', 'F') THEN 'bad_gender'
    WHEN upper(pattern_class) NOT IN ('A', 'L', 'R', 'T', 'W') THEN 'bad_class'
    ELSE 'ok' END AS status
FROM sidecars
"""
