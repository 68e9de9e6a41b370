WITH scoped AS (SELECT (dense_rank() OVER (ORDER BY hex_id) - 1) // 50 AS scope, * FROM ${located_pings})
SELECT hex_id, scope AS batch_no, devices_count, duration_s FROM ${scoped_profile}
