SELECT device_id, lat, lon, ping_time, delivered_on, hex_id FROM ${located_pings}
