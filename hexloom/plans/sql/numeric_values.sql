-- One row per cell and numeric feature, with null for a value that isn't finite.
SELECT hex_id, train, cost_of_living, feature, if(isfinite(raw), raw, NULL) AS value
FROM (
    SELECT hex_id, train,
           COLUMNS(* EXCLUDE (hex_id, train, province, county, district, neighbourhood, county_seat, closest_city))
               ::DOUBLE
    FROM ${feature_table}
) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (hex_id, train, cost_of_living))))
