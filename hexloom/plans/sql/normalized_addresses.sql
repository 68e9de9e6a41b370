WITH corrections AS MATERIALIZED ${place_name_corrections}
SELECT hex_id,
       (SELECT corrected_name FROM corrections WHERE level = 'province' AND raw_name = h.province) AS province,
       (SELECT corrected_name FROM corrections WHERE level = 'county' AND raw_name = h.county) AS county,
       (SELECT corrected_name FROM corrections WHERE level = 'district' AND raw_name = h.district) AS district,
       neighbourhood
FROM ${address_hierarchy} AS h
