"""Default values for Ecuador. Operators take them as arguments, so other countries need no code change."""

RESOLUTION = 8
UTC_OFFSET_HOURS = -5
LABEL = "cost_of_living"
SEED = 42

# Reference cities for distance calculations. Ties go to the city listed first.
ANCHOR_CITIES = ("Cuenca", "Guayaquil", "Quito")

# Minimum fuzzy match score for replacing a place name with its census spelling: the lowest that rounds above 87.
MATCH_THRESHOLD = 87.5

# Maps ISO 3166-2:EC subdivision codes to province names.
PROVINCE_CODES = {
    "EC-A": "Azuay",
    "EC-B": "Bolívar",
    "EC-F": "Cañar",
    "EC-C": "Carchi",
    "EC-H": "Chimborazo",
    "EC-X": "Cotopaxi",
    "EC-O": "El Oro",
    "EC-E": "Esmeraldas",
    "EC-W": "Galápagos",
    "EC-G": "Guayas",
    "EC-I": "Imbabura",
    "EC-L": "Loja",
    "EC-R": "Los Ríos",
    "EC-M": "Manabí",
    "EC-S": "Morona Santiago",
    "EC-N": "Napo",
    "EC-D": "Orellana",
    "EC-Y": "Pastaza",
    "EC-P": "Pichincha",
    "EC-SE": "Santa Elena",
    "EC-SD": "Santo Domingo de los Tsáchilas",
    "EC-U": "Sucumbíos",
    "EC-T": "Tungurahua",
    "EC-Z": "Zamora Chinchipe",
}

# Candidate geocoder fields for each address level, in priority order.
ADDRESS_FIELDS = {
    "county": ("county", "city", "town"),
    "district": ("city", "town", "city_district", "municipality", "village"),
    "neighbourhood": (
        "locality",
        "suburb",
        "neighbourhood",
        "hamlet",
        "isolated_dwelling",
        "quarter",
    ),
}

# (pattern, replacement) rules, applied in order, for place names that differ between the geocoder and the census.
NAME_REWRITES = {
    "province": (("Santo Domingo de los Tsáchilas", "Santo Domingo De Los Tsáchilas"),),
    "county": (("Sangolqui", "Rumiñahui"), ("Machachi", "Mejía")),
    "district": (
        ("^Parroquia ", ""),
        ("Ibarra", "San Miguel De Ibarra"),
        ("Durán", "Eloy Alfaro"),
        ("Santo Domingo", "Santo Domingo De Los Colorados"),
    ),
}

# Feature columns grouped by data source.
FEATURE_SOURCES = {
    "address": ("province", "county", "district", "neighbourhood"),
    "census": (
        "county_seat",
        "population",
        "pop_density_km2",
        "internet_y",
        "computer_y",
        "fridge_y",
        "poor_y",
    ),
    "mobility": ("devices_count", "duration_s"),
    "location": ("lat", "lon", "cuenca_km", "guayaquil_km", "quito_km", "closest_city"),
    "city": (
        "quality_index",
        "safety_index",
        "health_index",
        "meal",
        "milk",
        "bus_fare",
        "rent",
        "school_fee",
        "petrol",
    ),
}
