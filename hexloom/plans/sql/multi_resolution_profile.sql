WITH scoped AS (SELECT resolution AS scope, * FROM ${pings_by_resolution})
SELECT scope AS resolution, hex_id, devices_count, duration_s FROM ${scoped_profile}
