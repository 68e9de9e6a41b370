WITH readable AS (
    SELECT nullif(city, '-') AS city, try_cast(COLUMNS(* EXCLUDE (city, petrol)) AS DOUBLE),
           if(isfinite(petrol), petrol, NULL) AS petrol
    FROM prices
    WHERE ${price_is_readable}
), filled AS (
    SELECT city, coalesce(COLUMNS(* EXCLUDE (city)), avg(COLUMNS(* EXCLUDE (city))) OVER ()) FROM readable
)
SELECT city, avg(COLUMNS(* EXCLUDE (city))) FROM filled GROUP BY city
