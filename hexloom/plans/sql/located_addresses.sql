SELECT DISTINCT hex_id, lat AS lat1, lon AS lon1
FROM addresses
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
