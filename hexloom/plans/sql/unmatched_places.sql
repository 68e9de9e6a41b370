SELECT t.*,
       CASE WHEN count(c.province) = 0 THEN 'province'
            WHEN count(*) FILTER (c.county = t.county) = 0 THEN 'county'
            WHEN count(*) FILTER (c.county = t.county AND c.district = t.district) = 0 THEN 'district'
            ELSE 'density' END AS reason,
       count(*) FILTER (c.county = t.county AND c.district = t.county) > 0 AS fallback_found
FROM (SELECT province, county, district, count(*) AS cells FROM ${normalized_addresses} GROUP BY ALL) AS t
LEFT JOIN census AS c ON c.province = t.province
GROUP BY t.province, t.county, t.district, t.cells
HAVING count(c.pop_density_km2) FILTER (c.county = t.county AND c.district = t.district) = 0
