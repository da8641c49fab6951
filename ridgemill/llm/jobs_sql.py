"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from ridgemill.llm.quality_rules import STOP_WORDS

_STOP_WORD_VARIANTS = sorted(
    {form for word in STOP_WORDS for form in (word, word.capitalize())}
)

APPLY_QUALITY_RULES = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
                AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
            unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
        FROM texts
    ), repeats AS (
        SELECT doc_id, count(DISTINCT start + step) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) r(step)
        GROUP BY doc_id
    ), counts AS (
        SELECT *, len(words) AS n_words,
            length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            coalesce(covered, 0) AS n_repeat_words,
            greatest(n_words, 1) AS per_word, greatest(len(lines), 1) AS per_line
        FROM texts LEFT JOIN repeats USING (doc_id)
    ), judged AS (
        SELECT *, concat_ws(',',
            if(n_words < 50, 'n_words', NULL),
            if(2 * n_repeat_words > n_words, 'repeat_word_ratio', NULL),
            if(word_chars / per_word NOT BETWEEN 3 AND 12, 'mean_word_length', NULL),
            if(10 * n_symbols > per_word, 'symbol_ratio', NULL),
            if(4 * len(regexp_extract_all(whole, '!')) > per_word, 'exclamation_ratio', NULL),
            if(10 * len([w FOR w IN words IF regexp_matches(w, '\pL')]) < 7 * per_word,
                'letter_word_ratio', NULL),
            if(25 * len([w FOR w IN words IF w IN {_STOP_WORD_VARIANTS}]) < per_word,
                'stop_word_ratio', NULL),
            if(2 * n_dup_lines > per_line, 'dup_line_ratio', NULL),
            if(10 * len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦]')]) > 9 * per_line,
                'bullet_line_ratio', NULL),
            if(10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')])
                > 3 * per_line, 'ellipsis_line_ratio', NULL),
            if(n_words < 3 * per_line, 'words_per_line', NULL)
        ) AS failed_rules
        FROM counts
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        failed_rules = '' AS kept, failed_rules
    FROM judged
"""

ARCHIVE_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
            max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string([
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + ((('0x' || substr(digest, 1 + i // 8 * 10, 10))::BIGINT >> 35 - i % 8 * 5) & 31)
            ] FOR i IN range(32)
        ], '') AS payload_digest,
        if(page_id = response_id, 'response', 'revisit') AS record_type,
        nullif(response_id, page_id) AS refers_to
    FROM payloads
"""
