WITH addresses AS ${latest_address_records}
SELECT hex_id, line_no, h.province, h.county, h.district, h.neighbourhood, closest_city
FROM addresses
JOIN ${address_hierarchy} AS h USING (hex_id)
JOIN ${city_distances} USING (hex_id)
