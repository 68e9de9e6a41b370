WITH field_values AS (
    SELECT unnest(range(1, 17)) AS column_no, coalesce(unnest(fields), '') AS field
    FROM ${address_fields}
    WHERE fields IS NOT NULL AND fields[1] IS DISTINCT FROM 'hex_id'
), address_columns AS (
    SELECT unnest(range(1, 17)) AS column_no, unnest([
        'hex_id', 'lat', 'lon', 'iso3166_2_lvl4', 'county', 'city', 'town', 'city_district', 'municipality', 'village',
        'locality', 'suburb', 'neighbourhood', 'hamlet', 'isolated_dwelling', 'quarter']) AS column_name
)
SELECT column_no::INTEGER AS column_no, column_name,
       count(*) FILTER (field = '') AS empty_values,
       count(*) FILTER (regexp_full_match(field, '-?[0-9]{1,18}')) AS integer_values,
       count(*) FILTER (regexp_full_match(field, '-?([0-9]{19,}|[0-9]+\.[0-9]+)')) AS decimal_values,
       count(field) - empty_values - integer_values - decimal_values AS text_values,
       CASE WHEN text_values > 0 THEN 'string' WHEN decimal_values > 0 THEN 'double'
            WHEN integer_values > 0 THEN 'bigint' ELSE 'string' END AS inferred_type
FROM address_columns
LEFT JOIN field_values USING (column_no)
GROUP BY 1, 2
