-- Located pings with their cell at resolutions 6 to 9.
WITH projected AS (
    SELECT pings.*, resolution::INTEGER AS resolution,
           0.533::DOUBLE * pow(sqrt(7), 8 - resolution) AS edge,
           6371.0088::DOUBLE * radians(lon) AS x,
           6371.0088::DOUBLE * sin(radians(lat)) AS y
    FROM pings, range(6, 10) AS resolutions(resolution)
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), axial AS (
    SELECT *, (sqrt(3) * x - y) / 3 / edge AS q, 2 * y / 3 / edge AS r, -q - r AS s FROM projected
), rounded AS (
    SELECT *, floor(q + 0.5)::BIGINT AS rq, floor(r + 0.5)::BIGINT AS rr, floor(s + 0.5)::BIGINT AS rs FROM axial
)
SELECT device_id, lat, lon, timestamp_s, delivered_on, resolution,
       coalesce(timestamp_s >= 0 AND timestamp_s < 4000000000, false) AS timed,
       'g' || resolution || ':' || CASE
           WHEN abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s) THEN (-rr - rs) || ':' || rr
           WHEN abs(rr - r) > abs(rs - s) THEN rq || ':' || (-rq - rs)
           ELSE rq || ':' || rr END AS hex_id
FROM rounded
