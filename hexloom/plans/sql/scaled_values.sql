SELECT hex_id, train, cost_of_living, feature,
       CASE WHEN deviation >= 1e-9 THEN centred / deviation WHEN abs(centred) < 1e-9 THEN 0 ELSE centred END AS score
FROM (
    SELECT *, value - avg(value) FILTER (train) OVER (PARTITION BY feature) AS centred,
              stddev_pop(value) FILTER (train) OVER (PARTITION BY feature) AS deviation
    FROM ${numeric_values}
)
