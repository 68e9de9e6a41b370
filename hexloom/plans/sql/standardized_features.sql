PIVOT ${scaled_values}
ON feature IN (
    'population', 'pop_density_km2', 'internet_y', 'computer_y', 'fridge_y', 'poor_y', 'devices_count', 'duration_s',
    'lat', 'lon', 'cuenca_km', 'guayaquil_km', 'quito_km', 'quality_index', 'safety_index', 'health_index',
    'meal', 'milk', 'bus_fare', 'rent', 'school_fee', 'petrol')
USING first(score)
GROUP BY hex_id, train
