WITH delivered AS (SELECT * EXCLUDE (line_no) FROM ${latest_address_records}),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM addresses)
SELECT *, if(hex_id IN (SELECT hex_id FROM addresses), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT DISTINCT *, 'unchanged' FROM addresses WHERE hex_id NOT IN (SELECT hex_id FROM changed)
