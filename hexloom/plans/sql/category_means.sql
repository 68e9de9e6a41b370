WITH texts AS MATERIALIZED (
    SELECT texts.*, coalesce(fold, -1) AS fold, cost_of_living AS label
    FROM ${text_values} AS texts
    LEFT JOIN (${fold_assignment} JOIN train_cells USING (hex_id)) AS labelled
        ON train AND labelled.hex_id = texts.hex_id
), totals AS (
    SELECT feature, category, fold, count(*) AS cells, sum(label) AS total FROM texts WHERE train GROUP BY ALL
), priors AS (
    SELECT asked.fold, sum(total) / sum(cells) AS prior
    FROM (SELECT DISTINCT fold FROM texts) AS asked LEFT JOIN totals ON totals.fold != asked.fold
    GROUP BY ALL
)
SELECT hex_id, train, texts.feature, texts.category, coalesce(sum(cells), 0)::BIGINT AS category_rows,
       (coalesce(sum(total), 0) + 10 * any_value(prior)) / (category_rows + 10) AS encoded
FROM texts
JOIN priors USING (fold)
LEFT JOIN totals
    ON totals.feature = texts.feature AND totals.category IS NOT DISTINCT FROM texts.category
   AND totals.fold != texts.fold
GROUP BY hex_id, train, texts.feature, texts.category
