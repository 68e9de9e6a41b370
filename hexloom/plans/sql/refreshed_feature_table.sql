WITH merged AS MATERIALIZED ${merged_addresses},
original AS ${feature_table},
refreshed AS (WITH addresses AS (SELECT * FROM merged) SELECT * FROM ${feature_table})
SELECT n.*, (n.province, n.county, n.district, n.neighbourhood, n.lat, n.lon)
            IS DISTINCT FROM (o.province, o.county, o.district, o.neighbourhood, o.lat, o.lon) AS changed
FROM refreshed AS n
JOIN original AS o USING (hex_id, train)
