-- Every city and country that a client, a warehouse or a route names.
SELECT city, country FROM client_accounts WHERE city IS NOT NULL
UNION SELECT city, country FROM warehouses
UNION SELECT origin_city, 'Kazakhstan' FROM routes
UNION SELECT dest_city, 'Kazakhstan' FROM routes
