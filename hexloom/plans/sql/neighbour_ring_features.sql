WITH rings AS (
    SELECT hex_id AS centre, 'g8:' || (q + dq) || ':' || (r + dr) AS member
    FROM ${listed_grid_cells}, range(-2, 3) AS across(dq), range(-2, 3) AS down(dr)
    WHERE greatest(abs(dq), abs(dr), abs(dq + dr)) IN (1, 2)
)
SELECT centre AS hex_id, active_cells, mean_devices, ring_devices, mean_duration_s
FROM (
    SELECT centre, count(hex_id)::INTEGER AS active_cells, coalesce(sum(devices_count), 0) / 18 AS mean_devices,
           avg(duration_s) AS mean_duration_s
    FROM rings LEFT JOIN ${mobility_profile} ON hex_id = member
    GROUP BY centre
)
JOIN (
    SELECT centre, count(DISTINCT [device_id]) FILTER (hex_id IS NOT NULL) AS ring_devices
    FROM rings LEFT JOIN ${located_pings} ON hex_id = member
    GROUP BY centre
) USING (centre)
