SELECT date_trunc('hour', ping_time) AS hour_start, hex_id, count(*) AS ping_count,
       count(DISTINCT [device_id]) AS devices_count
FROM ${located_pings}
WHERE delivered_on - ping_time::DATE BETWEEN 0 AND 2
GROUP BY 1, 2
