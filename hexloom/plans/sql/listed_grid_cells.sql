SELECT hex_id, split_part(hex_id, ':', 2)::BIGINT AS q, split_part(hex_id, ':', 3)::BIGINT AS r
FROM (SELECT hex_id FROM train_cells UNION SELECT hex_id FROM test_cells)
WHERE regexp_full_match(hex_id, 'g8:-?[0-9]+:-?[0-9]+')
