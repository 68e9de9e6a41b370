WITH pairs AS (SELECT * FROM ${located_addresses}, ${anchors})
SELECT *
FROM (SELECT DISTINCT hex_id FROM addresses)
LEFT JOIN (
    SELECT hex_id, lat1 AS lat, lon1 AS lon,
           min(km) FILTER (name = 'Cuenca') AS cuenca_km,
           min(km) FILTER (name = 'Guayaquil') AS guayaquil_km,
           min(km) FILTER (name = 'Quito') AS quito_km,
           first(name ORDER BY km, name) AS closest_city
    FROM ${geodesic_km}
    GROUP BY 1, 2, 3
) USING (hex_id)
