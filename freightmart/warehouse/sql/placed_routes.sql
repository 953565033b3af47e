-- The route dimension, with cities instead of their keys.
SELECT route_id AS route_key, name, origin_city, dest_city, distance_km, estimated_hours FROM routes
