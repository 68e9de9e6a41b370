SELECT device_id, count(*) FILTER (lat1 != lat2 OR lon1 != lon2) AS moves,
       count(*) FILTER (km > 1 + 1000 * step_s / 3600) AS jumps, jumps / moves AS jump_share
FROM ${measured_steps}
GROUP BY device_id
HAVING jumps > 0
