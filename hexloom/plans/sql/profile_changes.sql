WITH first_profile AS (
    WITH scoped AS (SELECT 0 AS scope, * FROM ${located_pings} WHERE delivered_on < DATE '2023-03-27')
    SELECT * FROM ${scoped_profile}
)
SELECT latest.*, CASE
    WHEN first_profile.hex_id IS NULL THEN 'inserted'
    WHEN first_profile.devices_count = latest.devices_count
     AND first_profile.duration_s IS NOT DISTINCT FROM latest.duration_s THEN 'unchanged'
    ELSE 'updated' END AS outcome
FROM ${mobility_profile} AS latest
LEFT JOIN first_profile ON first_profile.hex_id = latest.hex_id
