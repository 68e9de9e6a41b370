WITH cells AS MATERIALIZED (
    SELECT fold, closest_city, cost_of_living AS label
    FROM train_cells JOIN ${fold_assignment} USING (hex_id) LEFT JOIN ${city_distances} USING (hex_id)
), predicted AS (
    SELECT fold, label,
           (SELECT avg(o.label) FROM cells AS o WHERE o.fold != c.fold) AS overall,
           (SELECT avg(o.label) FROM cells AS o WHERE o.fold != c.fold AND o.closest_city = c.closest_city) AS by_city
    FROM cells AS c
), scores AS (
    SELECT predictor, fold, count(*) AS held_out_rows, -sqrt(avg(miss * miss)) AS neg_rmse, -avg(abs(miss)) AS neg_mae
    FROM (
        SELECT fold, unnest(['global_mean', 'city_mean']) AS predictor,
               label - unnest([overall, coalesce(by_city, overall)]) AS miss
        FROM predicted
        WHERE overall IS NOT NULL
    )
    GROUP BY ALL
)
SELECT * FROM scores
UNION ALL
SELECT predictor, -1, sum(held_out_rows)::BIGINT, avg(neg_rmse), avg(neg_mae) FROM scores GROUP BY predictor
