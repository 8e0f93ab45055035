"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

BASE_QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS last_five
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n FROM (
        SELECT doc_id, unnest(range(place - 4, place + 1)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, last_five) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
