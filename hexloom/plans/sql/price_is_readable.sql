SELECT list_bool_and([
    price IS NULL OR regexp_full_match(price, '-|-?[0-9]+(\.[0-9]+)?')
    FOR price IN [meal, milk, bus_fare, rent, school_fee]])
