WITH names AS (
    SELECT DISTINCT listed, level, name,
           trim(regexp_replace(lower(regexp_replace(name, '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]', ' ', 'g')) AS folded,
           list_sort(regexp_extract_all(folded, '[a-z0-9]+')) AS words
    FROM (
        SELECT false AS listed, province, county, district FROM ${address_hierarchy}
        UNION ALL
        SELECT true, province, county, district FROM census
    ) UNPIVOT (name FOR level IN (province, county, district))
), name_pairs AS (
    SELECT x.level, x.name AS raw_name, y.name AS candidate, x.folded AS a, y.folded AS b,
           x.words AS words_a, y.words AS words_b,
           least(length(a), length(b)) AS shorter, greatest(length(a), length(b)) AS longer
    FROM names AS x JOIN names AS y ON x.level = y.level AND y.listed AND NOT x.listed
), word_sets AS (
    SELECT *, shared || list_sort(list_distinct([w FOR w IN words_a IF NOT list_contains(shared, w)])) AS all_a,
              shared || list_sort(list_distinct([w FOR w IN words_b IF NOT list_contains(shared, w)])) AS all_b
    FROM (SELECT *, list_sort(list_intersect(words_a, words_b)) AS shared FROM name_pairs WHERE longer < 1.5 * shorter)
), compared AS MATERIALIZED (
    SELECT level, raw_name, candidate, unnest([100, 95, 95, 95, 95]) AS weight,
           coalesce(array_to_string(unnest([[a], words_a, shared, shared, all_a]), ' '), '') AS x,
           array_to_string(unnest([[b], words_b, all_a, all_b, all_b]), ' ') AS y
    FROM word_sets
), scores AS (
    SELECT level, raw_name, candidate, 2 * weight * list_max(list_reduce(
               [[unicode(c)::BIGINT] FOR c IN string_split(x, '')],
               lambda above, letter: [0] || [
                   list_max([greatest(above[k + 1], above[k] + (unicode(y[k]) = letter[1])::BIGINT)
                             FOR k IN generate_series(1, j)])
                   FOR j IN generate_series(1, length(y))],
               [0::BIGINT FOR j IN generate_series(0, length(y))])) / (length(x) + length(y)) AS score
    FROM compared
    -- Texts that are further apart than this score below 87.5.
    WHERE 8 * levenshtein(x, y) <= length(x) + length(y)
    UNION ALL
    SELECT level, raw_name, candidate, 90 FROM name_pairs
    WHERE shorter > 0 AND longer BETWEEN 1.5 * shorter AND 8 * shorter AND (contains(a, b) OR contains(b, a))
    UNION ALL
    SELECT level, raw_name, candidate, 100 FROM name_pairs WHERE raw_name = candidate
)
SELECT level, raw_name, coalesce(candidate, raw_name) AS corrected_name, score
FROM (SELECT level, name AS raw_name FROM names WHERE NOT listed)
LEFT JOIN (SELECT * FROM scores WHERE score >= 87.5) USING (level, raw_name)
QUALIFY row_number() OVER (PARTITION BY level, raw_name ORDER BY candidate != raw_name, score DESC, candidate) = 1
