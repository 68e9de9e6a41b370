-- Visits within each scope of the table `scoped`.
WITH kept AS (
    SELECT scope, device_id, timestamp_s, hex_id
    FROM scoped
    WHERE timed AND device_id IS NOT NULL
    QUALIFY hex_id IS DISTINCT FROM lag(hex_id) OVER (PARTITION BY scope, device_id ORDER BY timestamp_s, hex_id)
         OR timestamp_s = max(timestamp_s) OVER (PARTITION BY scope, device_id)
)
SELECT scope, device_id, row_number() OVER trajectory AS visit_no, hex_id, timestamp_s AS start_s,
       lead(timestamp_s) OVER trajectory - timestamp_s AS duration_s,
       lead(hex_id) OVER trajectory AS next_hex_id
FROM kept
WINDOW trajectory AS (PARTITION BY scope, device_id ORDER BY timestamp_s, hex_id)
QUALIFY duration_s IS NOT NULL
