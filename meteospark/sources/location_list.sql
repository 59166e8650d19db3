-- Active configured places, names and positions unchanged.
SELECT location_id, city, country, latitude, longitude FROM locations WHERE active
