WITH triples AS (
    SELECT n.province, n.county, h.district AS raw_district, count(*) AS cells
    FROM ${normalized_addresses} AS n JOIN ${address_hierarchy} AS h USING (hex_id)
    WHERE n.province IS NOT NULL AND n.county IS NOT NULL AND h.district IS NOT NULL
    GROUP BY ALL
), recoded AS (
    -- levenshtein counts bytes, so each pair's characters are first mapped to one-byte stand-ins.
    SELECT triples.*, census.district AS candidate, lower(raw_district) AS a, lower(candidate) AS b,
           array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
           array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], '') AS stand_ins
    FROM triples LEFT JOIN census USING (province, county)
), scored AS (
    SELECT *, 100 * (1 - levenshtein(translate(a, letters, stand_ins), translate(b, letters, stand_ins))
                         / greatest(length(a), length(b), 1)) AS score
    FROM recoded
)
SELECT province, county, raw_district, cells, if(score >= 87.5, candidate, raw_district) AS district, score
FROM scored
QUALIFY row_number() OVER (
    PARTITION BY province, county, raw_district ORDER BY score DESC, candidate != raw_district, candidate) = 1
