WITH numbers AS (
    SELECT hex_id, train, if(train, cost_of_living, NULL) AS label, list(score ORDER BY feature) AS scores
    FROM ${scaled_values}
    GROUP BY ALL
), blocks AS (
    SELECT hex_id, train, 44 + sum(width) AS width, list(block_end - width + hot_index ORDER BY feature) AS hot
    FROM (
        SELECT *, 44 + sum(width) OVER (PARTITION BY hex_id, train ORDER BY feature) AS block_end
        FROM ${one_hot_features}
    )
    GROUP BY hex_id, train
)
SELECT hex_id, train, label, [coalesce(score, 0) FOR score IN scores] AS scaled,
       ([21 + n FOR n IN range(1, 23) IF scores[n] IS NULL] || [n FOR n IN hot IF n IS NOT NULL])::INTEGER[] AS ones,
       width::INTEGER AS width
FROM numbers JOIN blocks USING (hex_id, train)
