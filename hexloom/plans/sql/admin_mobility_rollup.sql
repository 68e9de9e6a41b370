SELECT CASE grouping(province, county, district)
           WHEN 0 THEN 'district' WHEN 1 THEN 'county' WHEN 3 THEN 'province' ELSE 'all' END AS level,
       province, county, district, count(*) AS ping_count, count(DISTINCT hex_id) AS cells,
       count(DISTINCT [device_id]) AS devices_count
FROM ${located_pings}
LEFT JOIN ${address_census_match} USING (hex_id)
GROUP BY ROLLUP (province, county, district)
HAVING count(*) > 0
