SELECT ping_time::DATE AS ping_date, hex_id, count(*) AS ping_count, count(DISTINCT [device_id]) AS devices_count,
       count(*) FILTER (delivered_on - ping_time::DATE > 1) AS late_pings, max(delivered_on) AS last_delivery
FROM ${located_pings}
WHERE timed
GROUP BY 1, 2
