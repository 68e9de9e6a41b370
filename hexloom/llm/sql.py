"""DuckDB reference queries over a ``documents`` view for two of the operators. Tests compare their results."""

REMAINING_LINES = r"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS number FROM texts
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER w AS last, row_number() OVER w AS turn,
           [line, lead(line) OVER w, lead(line, 2) OVER w] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW w AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    SELECT * FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
), gaps AS (
    SELECT *, coalesce(turn - lag(turn) OVER (PARTITION BY doc_id ORDER BY turn) > 3, true)::INT AS opens FROM repeats
), spans AS (
    SELECT doc_id, min(first)::INT AS first, max(last)::INT AS last
    FROM (SELECT *, sum(opens) OVER (PARTITION BY doc_id ORDER BY turn) AS span FROM gaps)
    GROUP BY doc_id, span
), remaining AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS text, count(*) AS n_left
    FROM lines ANTI JOIN spans ON lines.doc_id = spans.doc_id AND number BETWEEN first AND last
    GROUP BY doc_id
), removed AS (
    SELECT doc_id, list({'first': first, 'last': last} ORDER BY first) AS spans FROM spans GROUP BY doc_id
)
SELECT doc_id, coalesce(text, '') AS text, CASE WHEN lines = [''] THEN 0 ELSE len(lines) END AS n_lines,
       len(lines) - coalesce(n_left, 0) AS n_removed, coalesce(spans, []) AS removed_spans
FROM texts LEFT JOIN remaining USING (doc_id) LEFT JOIN removed USING (doc_id)
"""

BASE_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM texts
), windows AS (
    SELECT *, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY number)
), repeated AS (
    SELECT doc_id, number FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT number) AS n_covered
    FROM (SELECT doc_id, unnest(range(number, number + 3)) AS number FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
