WITH numbers AS MATERIALIZED ${numeric_values},
ranked AS (
    SELECT feature, value, cost_of_living AS label,
           rank() OVER (PARTITION BY feature ORDER BY x) + count(*) OVER (PARTITION BY feature, x) / 2 AS x_rank,
           rank() OVER (PARTITION BY feature ORDER BY y) + count(*) OVER (PARTITION BY feature, y) / 2 AS y_rank
    FROM (SELECT *, round(value, 6) AS x, round(cost_of_living, 6) AS y FROM numbers WHERE train AND value IS NOT NULL)
), summary AS (
    SELECT feature, count(value) AS pairs, least(stddev_pop(value), stddev_pop(label)) >= 1e-9 AS varies,
           corr(value, label) AS by_value, corr(x_rank, y_rank) AS by_rank
    FROM (SELECT DISTINCT feature FROM numbers) LEFT JOIN ranked USING (feature)
    GROUP BY feature
)
SELECT feature, pairs, if(varies, by_value, NULL) AS pearson,
       if(varies AND isfinite(by_rank), by_rank, NULL) AS spearman
FROM summary
