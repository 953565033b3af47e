-- The dimension of storage sites, with places instead of their keys.
SELECT warehouse_id AS warehouse_key, name, city, country, capacity_m3 FROM warehouses
