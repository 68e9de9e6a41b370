WITH scoped AS (SELECT 0 AS scope, * FROM ${located_pings})
SELECT hex_id, devices_count, duration_s FROM ${scoped_profile}
