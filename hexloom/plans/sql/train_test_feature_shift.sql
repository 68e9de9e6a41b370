SELECT feature,
       avg((value IS NULL)::INTEGER) FILTER (train) AS train_missing,
       avg((value IS NULL)::INTEGER) FILTER (NOT train) AS test_missing,
       avg(value) FILTER (train) AS train_mean,
       avg(value) FILTER (NOT train) AS test_mean,
       max(abs(train_below / nullif(train_values, 0) - test_below / nullif(test_values, 0))) AS ks_distance
FROM (
    SELECT *, count(value) FILTER (train) OVER below AS train_below,
              count(value) FILTER (NOT train) OVER below AS test_below,
              count(value) FILTER (train) OVER (PARTITION BY feature) AS train_values,
              count(value) FILTER (NOT train) OVER (PARTITION BY feature) AS test_values
    FROM ${numeric_values}
    WINDOW below AS (PARTITION BY feature ORDER BY round(value, 6))
)
GROUP BY feature
