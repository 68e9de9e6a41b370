SELECT * EXCLUDE (match_kind)
FROM (
    SELECT hex_id, cost_of_living, true AS train FROM train_cells
    UNION ALL
    SELECT hex_id, if(regexp_full_match(cost_of_living, '-?[0-9]+(\.[0-9]+)?'), cost_of_living, NULL)::DOUBLE, false
    FROM test_cells
)
LEFT JOIN ${address_census_match} USING (hex_id)
LEFT JOIN ${mobility_profile} USING (hex_id)
LEFT JOIN ${city_distances} USING (hex_id)
LEFT JOIN (SELECT * RENAME (city AS closest_city) FROM quality_of_life) USING (closest_city)
LEFT JOIN (SELECT * RENAME (city AS closest_city) FROM ${city_prices}) USING (closest_city)
