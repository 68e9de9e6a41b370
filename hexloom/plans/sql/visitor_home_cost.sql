SELECT seen.hex_id,
       count(*) FILTER (home_hex_id = seen.hex_id) AS residents,
       count(*) FILTER (home_hex_id != seen.hex_id) AS visitors,
       count(*) FILTER (home_hex_id IS NULL) AS unplaced,
       count(cost_of_living) FILTER (home_hex_id != seen.hex_id) AS labelled_visitors,
       avg(cost_of_living) FILTER (home_hex_id != seen.hex_id) AS mean_home_cost
FROM (SELECT DISTINCT hex_id, device_id FROM ${located_pings} WHERE device_id IS NOT NULL) AS seen
LEFT JOIN ${device_home_cells} USING (device_id)
LEFT JOIN train_cells ON train_cells.hex_id = home_hex_id
GROUP BY seen.hex_id
