SELECT province, county, district, county_seat, population, pop_density_km2,
       internet_y / nullif(internet_y + internet_n, 0) AS internet_y,
       computer_y / nullif(computer_y + computer_n, 0) AS computer_y,
       fridge_y / nullif(fridge_y + fridge_n, 0) AS fridge_y,
       poor_y / nullif(poor_y + poor_n, 0) AS poor_y
FROM census
