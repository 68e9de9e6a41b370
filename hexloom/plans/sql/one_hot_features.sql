WITH texts AS MATERIALIZED ${text_values},
categories AS (
    SELECT *, count(*) OVER (PARTITION BY feature) AS seen, seen - (seen = 2)::INTEGER AS width,
           row_number() OVER (PARTITION BY feature ORDER BY category NULLS LAST) - 1 - (seen = 2)::INTEGER AS place
    FROM (SELECT DISTINCT feature, category FROM texts WHERE train)
)
SELECT texts.*, coalesce(widths.width, 0)::INTEGER AS width, nullif(c.place, -1)::INTEGER AS hot_index
FROM texts
LEFT JOIN (SELECT DISTINCT feature, width FROM categories) AS widths ON widths.feature = texts.feature
LEFT JOIN categories AS c ON c.feature = texts.feature AND c.category IS NOT DISTINCT FROM texts.category
