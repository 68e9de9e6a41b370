SELECT DISTINCT hex_id,
       province.regexp_replace('Santo Domingo de los Tsáchilas', 'Santo Domingo De Los Tsáchilas') AS province,
       (coalesce(county, city, town))
           .regexp_replace('Sangolqui', 'Rumiñahui')
           .regexp_replace('Machachi', 'Mejía') AS county,
       (coalesce(city, town, city_district, municipality, village))
           .regexp_replace('^Parroquia ', '')
           .regexp_replace('Ibarra', 'San Miguel De Ibarra')
           .regexp_replace('Durán', 'Eloy Alfaro')
           .regexp_replace('Santo Domingo', 'Santo Domingo De Los Colorados') AS district,
       coalesce(locality, suburb, neighbourhood, hamlet, isolated_dwelling, quarter) AS neighbourhood
FROM addresses
LEFT JOIN province_codes ON code = iso3166_2_lvl4
