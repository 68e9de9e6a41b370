WITH pairs AS (
    SELECT hex_id, lat1, lon1, name, priority, lat AS lat2, lon AS lon2
    FROM ${located_addresses}, gazetteer
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT *
FROM (SELECT DISTINCT hex_id FROM addresses)
LEFT JOIN (
    SELECT hex_id, first(name ORDER BY km, priority, name) AS place, min(km) AS distance_km
    FROM ${geodesic_km}
    GROUP BY hex_id
) USING (hex_id)
