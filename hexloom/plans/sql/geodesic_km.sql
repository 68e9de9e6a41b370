-- The rows of the table `pairs` with the distance from (lat1, lon1) to (lat2, lon2), by Vincenty's iteration.
-- It doesn't converge for nearly opposite points.
WITH RECURSIVE ends AS (
    SELECT DISTINCT lat1, lon1, lat2, lon2, 1 / 298.257223563::DOUBLE AS f, radians(lon2 - lon1) AS gap,
           atan((1 - f) * tan(radians(lat1))) AS u1, atan((1 - f) * tan(radians(lat2))) AS u2
    FROM pairs
), solved AS (
    SELECT ends AS e, 0 AS step, gap AS lam, 0::DOUBLE AS arc, 0::DOUBLE AS cos_sq, 0::DOUBLE AS mid FROM ends
    UNION ALL
    SELECT e, step + 1, e.gap + (1 - c) * e.f * sin_az * (s + c * sin(s) * (m + c * cos(s) * (2 * m * m - 1))), s, k, m
    FROM (
        SELECT *, e.f / 16 * k * (4 + e.f * (4 - 3 * k)) AS c,
               coalesce(cos(s) - 2 * sin(e.u1) * sin(e.u2) / nullif(k, 0), 0) AS m
        FROM (
            SELECT *, coalesce(cos(e.u1) * cos(e.u2) * sin(lam) / nullif(sin(s), 0), 0) AS sin_az, 1 - sin_az ** 2 AS k
            FROM (
                SELECT e, step, lam, atan2(
                    sqrt((cos(e.u2) * sin(lam)) ** 2 + (cos(e.u1) * sin(e.u2) - sin(e.u1) * cos(e.u2) * cos(lam)) ** 2),
                    sin(e.u1) * sin(e.u2) + cos(e.u1) * cos(e.u2) * cos(lam)) AS s
                FROM solved
                WHERE step < 8)))
), measured AS (
    SELECT e.lat1, e.lon1, e.lat2, e.lon2, cos_sq * ((1 - e.f) ** -2 - 1) AS u,
           u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS b,
           6378.137 * (1 - e.f) * (1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))))
           * (arc - b * sin(arc) * (mid + b / 4 * (cos(arc) * (2 * mid ** 2 - 1)
              - b / 6 * mid * (4 * sin(arc) ** 2 - 3) * (4 * mid ** 2 - 3)))) AS km
    FROM solved
    WHERE step = 8
)
SELECT pairs.*, km FROM pairs LEFT JOIN measured USING (lat1, lon1, lat2, lon2)
