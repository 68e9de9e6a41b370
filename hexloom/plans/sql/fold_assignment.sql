SELECT hex_id, row_number() OVER by_id - 1 AS row_no, (ntile(5) OVER by_id - 1)::INTEGER AS fold
FROM train_cells
WINDOW by_id AS (ORDER BY hex_id)
