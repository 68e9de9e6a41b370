SELECT device_id, count(*) AS ping_count, max(timestamp_s) - min(timestamp_s) AS span_s,
       coalesce(sum(km), 0) AS path_km, coalesce(max(km), 0) AS longest_step_km
FROM ${measured_steps}
GROUP BY device_id
