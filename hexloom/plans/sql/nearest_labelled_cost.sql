WITH cells AS MATERIALIZED ${listed_grid_cells},
targets AS (SELECT hex_id, q, r FROM cells JOIN test_cells USING (hex_id)),
nearest AS (
    SELECT t.hex_id, s.hex_id AS neighbour, s.cost_of_living,
           0.533::DOUBLE * sqrt(3 * ((s.q - t.q) ** 2 + (s.q - t.q) * (s.r - t.r) + (s.r - t.r) ** 2)) AS km
    FROM targets AS t
    JOIN (SELECT * FROM cells JOIN train_cells USING (hex_id)) AS s ON s.hex_id != t.hex_id
    QUALIFY row_number() OVER (PARTITION BY t.hex_id ORDER BY km, neighbour) <= 5
)
SELECT hex_id, coalesce(list(neighbour ORDER BY km, neighbour) FILTER (neighbour IS NOT NULL), []) AS neighbours,
       avg(cost_of_living) AS mean_cost, max(km) AS farthest_km
FROM targets
LEFT JOIN nearest USING (hex_id)
GROUP BY hex_id
