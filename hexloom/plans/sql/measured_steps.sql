WITH pairs AS (
    SELECT device_id, timestamp_s, lead(timestamp_s) OVER path - timestamp_s AS step_s,
           lat AS lat1, lon AS lon1, lead(lat) OVER path AS lat2, lead(lon) OVER path AS lon2
    FROM ${tracked_pings}
    WINDOW path AS (PARTITION BY device_id ORDER BY timestamp_s, lat, lon)
)
SELECT * FROM ${geodesic_km}
