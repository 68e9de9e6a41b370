WITH roles AS (
    SELECT hex_id, true AS train, held_out::INTEGER AS fold, folded.fold != held_out AS fitting
    FROM ${fold_assignment} AS folded, range(5) AS folds(held_out)
)
SELECT fold, feature, count(value) FILTER (fitting) AS present_rows, avg(value) FILTER (fitting) AS mean_value,
       if(stddev_pop(value) FILTER (fitting) < 1e-9, 0, stddev_pop(value) FILTER (fitting)) AS deviation,
       NULL::BIGINT AS categories, NULL::BIGINT AS unseen_rows
FROM ${numeric_values} JOIN roles USING (hex_id, train)
GROUP BY fold, feature
UNION ALL
SELECT fold, feature, count(category) FILTER (fitting), NULL, NULL,
       count(DISTINCT [category]) FILTER (fitting), count(*) FILTER (NOT is_seen)
FROM (
    SELECT *, bool_or(fitting) OVER (PARTITION BY fold, feature, category) AS is_seen
    FROM ${text_values} JOIN roles USING (hex_id, train)
)
GROUP BY fold, feature
