SELECT *, CASE WHEN timed THEN make_timestamp(timestamp_s * 1000000) END AS ping_time
FROM ${pings_by_resolution}
WHERE resolution = 8
