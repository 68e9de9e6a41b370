WITH judged AS (
    SELECT line_no, CASE
               WHEN fields IS NULL THEN 'malformed'
               WHEN fields[1] = 'hex_id' THEN 'header'
               WHEN coalesce(fields[1], '') = '' THEN 'no_key'
               WHEN NOT regexp_full_match(fields[2], '-?[0-9]+(\.[0-9]+)?')
                 OR NOT regexp_full_match(fields[3], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
               ELSE 'ok' END AS status,
           if(status = 'ok', fields, NULL) AS f
    FROM ${address_fields}
)
SELECT line_no, status, f[1] AS hex_id, f[2]::DOUBLE AS lat, f[3]::DOUBLE AS lon, f[4] AS iso3166_2_lvl4,
       f[5] AS county, f[6] AS city, f[7] AS town, f[8] AS city_district, f[9] AS municipality, f[10] AS village,
       f[11] AS locality, f[12] AS suburb, f[13] AS neighbourhood, f[14] AS hamlet, f[15] AS isolated_dwelling,
       f[16] AS quarter
FROM judged
