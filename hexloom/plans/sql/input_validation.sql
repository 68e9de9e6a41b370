SELECT 'pings' AS table_name, unnest(['unlocated', 'untimed', 'no_device', 'repeated']) AS check_name,
       count(*) AS total_rows,
       count(*) - unnest([
           count(*) FILTER (abs(lat) <= 90 AND abs(lon) <= 180),
           count(*) FILTER (timestamp_s >= 0 AND timestamp_s < 4000000000),
           count(device_id),
           count(DISTINCT pings)]) AS bad_rows
FROM pings
UNION ALL
SELECT 'addresses', unnest(['unlocated', 'unknown_code', 'repeated']), count(*),
       count(*) - unnest([
           count(*) FILTER (abs(lat) <= 90 AND abs(lon) <= 180),
           count(*) FILTER (iso3166_2_lvl4 IS NULL OR iso3166_2_lvl4 IN (SELECT code FROM province_codes)),
           count(DISTINCT addresses)])
FROM addresses
UNION ALL
SELECT 'census', 'no_density', count(*), count(*) - count(pop_density_km2) FROM census
UNION ALL
SELECT 'prices', 'bad_number', count(*), count(*) FILTER (NOT ${price_is_readable}) FROM prices
UNION ALL
SELECT 'train_cells', 'no_address', count(*), count(*) FILTER (hex_id NOT IN (SELECT hex_id FROM addresses))
FROM train_cells
UNION ALL
SELECT 'test_cells', unnest(['no_address', 'also_in_train']), count(*),
       unnest([
           count(*) FILTER (hex_id NOT IN (SELECT hex_id FROM addresses)),
           count(*) FILTER (hex_id IN (SELECT hex_id FROM train_cells))])
FROM test_cells
