WITH tried AS (
    SELECT hex_id, province, county, neighbourhood, pop_density_km2 IS NOT NULL AS is_direct,
           if(is_direct, district, county) AS district
    FROM ${normalized_addresses}
    LEFT JOIN census USING (province, county, district)
)
SELECT hex_id, province, county, district, neighbourhood,
       CASE WHEN is_direct THEN 'direct' WHEN is_found THEN 'fallback' ELSE 'unresolved' END AS match_kind,
       county_seat, population, pop_density_km2, internet_y, computer_y, fridge_y, poor_y
FROM tried
LEFT JOIN (SELECT *, true AS is_found FROM ${census_ratios}) USING (province, county, district)
