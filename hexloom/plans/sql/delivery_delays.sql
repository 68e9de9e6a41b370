SELECT (first_delivery - make_timestamp(timestamp_s * 1000000)::DATE)::INTEGER AS delay_days,
       count(*) AS reports, sum(deliveries - 1)::BIGINT AS repeats
FROM (
    SELECT device_id, lat, lon, timestamp_s, min(delivered_on) AS first_delivery, count(*) AS deliveries
    FROM pings
    WHERE timestamp_s >= 0 AND timestamp_s < 4000000000
    GROUP BY ALL
)
GROUP BY 1
