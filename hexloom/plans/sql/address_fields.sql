-- Each raw record's fields, or null if it isn't one well-formed record of 16.
SELECT line_no, CASE WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){16}') THEN [
           if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
           FOR field IN regexp_extract_all(csv_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)] END AS fields
FROM address_csv
