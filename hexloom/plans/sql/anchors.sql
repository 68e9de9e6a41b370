SELECT name, lat AS lat2, lon AS lon2 FROM gazetteer WHERE name IN ('Cuenca', 'Guayaquil', 'Quito')
