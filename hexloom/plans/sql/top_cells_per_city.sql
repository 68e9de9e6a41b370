SELECT closest_city,
       (row_number() OVER (PARTITION BY closest_city ORDER BY devices_count DESC, hex_id))::INTEGER AS cell_rank,
       hex_id, devices_count, duration_s, cost_of_living
FROM ${mobility_profile}
JOIN ${city_distances} USING (hex_id)
LEFT JOIN train_cells USING (hex_id)
WHERE closest_city IS NOT NULL
QUALIFY cell_rank <= 20
