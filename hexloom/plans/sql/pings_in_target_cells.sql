SELECT hex_id, device_id, lat, lon, timestamp_s
FROM ${located_pings}
WHERE hex_id IN (SELECT hex_id FROM train_cells UNION SELECT hex_id FROM test_cells)
