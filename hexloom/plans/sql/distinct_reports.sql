SELECT DISTINCT device_id, lat, lon, ping_time, hex_id FROM ${located_pings} WHERE timed
