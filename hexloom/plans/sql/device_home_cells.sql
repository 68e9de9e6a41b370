WITH at_night AS (
    SELECT device_id, hex_id, ping_time - INTERVAL 5 HOUR AS local_time, (local_time - INTERVAL 12 HOUR)::DATE AS night
    FROM ${tracked_pings}
    WHERE hour(local_time) >= 21 OR hour(local_time) < 6
)
SELECT device_id, hex_id AS home_hex_id, nights, night_pings, all_nights
FROM (SELECT device_id, hex_id, count(DISTINCT night) AS nights, count(*) AS night_pings FROM at_night GROUP BY ALL)
JOIN (SELECT device_id, count(DISTINCT night) AS all_nights FROM at_night GROUP BY ALL) USING (device_id)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY nights DESC, night_pings DESC, hex_id) = 1
