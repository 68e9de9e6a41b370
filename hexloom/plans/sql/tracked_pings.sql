SELECT * FROM ${located_pings} WHERE timed AND device_id IS NOT NULL
