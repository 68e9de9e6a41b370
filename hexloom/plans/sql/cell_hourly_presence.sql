SELECT hex_id, ((clock_hour + 19) % 24)::INTEGER AS local_hour,
       sum(least(start_s + duration_s, clock_hour * 3600 + 3600) - greatest(start_s, clock_hour * 3600))::BIGINT
           AS presence_s,
       count(DISTINCT device_id) AS devices_count
FROM (
    SELECT *, unnest(generate_series(start_s // 3600, (start_s + duration_s - 1) // 3600)) AS clock_hour
    FROM ${device_visits}
    WHERE duration_s > 0
)
GROUP BY 1, 2
