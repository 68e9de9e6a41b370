SELECT from_hex_id, to_hex_id, count(*) AS moves, count(DISTINCT device_id) AS devices_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_hex_id) AS share
FROM (
    SELECT device_id, hex_id AS from_hex_id,
           lead(hex_id) OVER (PARTITION BY device_id ORDER BY timestamp_s, hex_id) AS to_hex_id
    FROM ${tracked_pings}
)
WHERE from_hex_id != to_hex_id
GROUP BY from_hex_id, to_hex_id
