SELECT hex_id, count(*) AS visits, sum(duration_s)::BIGINT AS total_s, max(duration_s) AS max_s,
       quantile_cont(duration_s, 0.25) AS p25_s, quantile_cont(duration_s, 0.5) AS p50_s,
       quantile_cont(duration_s, 0.75) AS p75_s, quantile_cont(duration_s, 0.95) AS p95_s
FROM ${device_visits}
GROUP BY hex_id
