WITH cells AS MATERIALIZED (SELECT * FROM ${listed_grid_cells} JOIN train_cells USING (hex_id))
SELECT greatest(abs(a.q - b.q), abs(a.r - b.r), abs(a.q - b.q + a.r - b.r))::INTEGER AS steps, count(*) AS pairs,
       nullif(corr(a.cost_of_living, b.cost_of_living), 'NaN') AS correlation,
       sqrt(avg((a.cost_of_living - b.cost_of_living) ** 2)) AS rms_gap
FROM cells AS a JOIN cells AS b ON (a.q, a.r) < (b.q, b.r)
WHERE steps <= 4
GROUP BY 1
