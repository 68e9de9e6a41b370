SELECT hex_id, train, feature, category
FROM ${feature_table}
UNPIVOT INCLUDE NULLS (category FOR feature IN (province, county, district, neighbourhood, county_seat, closest_city))
