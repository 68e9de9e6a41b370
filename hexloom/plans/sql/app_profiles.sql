-- Each ping's app travels inside its device id while its cell is found.
WITH pings AS (
    SELECT {'app': app, 'id': ad_id} AS device_id, latitude AS lat, longitude AS lon,
           epoch_s AS timestamp_s, delivered_on
    FROM world_pings WHERE app IS NOT NULL
), scoped AS (
    SELECT device_id.app AS scope, device_id.id AS device_id, timestamp_s, timed, hex_id FROM ${located_pings}
)
SELECT scope AS app, hex_id, devices_count, duration_s FROM ${scoped_profile}
