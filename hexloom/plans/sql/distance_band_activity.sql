WITH located AS (SELECT device_id, lat AS lat1, lon AS lon1 FROM ${located_pings}),
pairs AS (SELECT * FROM (SELECT DISTINCT lat1, lon1 FROM located), ${anchors})
SELECT closest_city, band_km, count(*) AS ping_count, count(DISTINCT [device_id]) AS devices_count
FROM located
JOIN (
    SELECT lat1, lon1, first(name ORDER BY km, name) AS closest_city, (floor(min(km) / 5) * 5)::INTEGER AS band_km
    FROM ${geodesic_km}
    GROUP BY 1, 2
) USING (lat1, lon1)
GROUP BY 1, 2
