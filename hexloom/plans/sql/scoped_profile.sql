-- The mobility profile within each scope of the table `scoped`.
SELECT scope, hex_id, devices_count, duration_s
FROM (SELECT scope, hex_id, count(DISTINCT [device_id]) AS devices_count FROM scoped GROUP BY ALL)
LEFT JOIN (SELECT scope, hex_id, median(duration_s) AS duration_s FROM ${scoped_visits} GROUP BY ALL)
USING (scope, hex_id)
