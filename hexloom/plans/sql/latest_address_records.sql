SELECT * EXCLUDE (status)
FROM ${address_records}
WHERE status = 'ok'
QUALIFY line_no = max(line_no) OVER (PARTITION BY hex_id)
