WITH stored AS ${first_client_versions},
snapshot AS ${client_snapshot},
known AS (FROM ${places} UNION SELECT city, country FROM snapshot),
changed AS (
    SELECT * REPLACE (coalesce(city, 'Almaty') AS city) FROM snapshot s
    WHERE EXISTS (FROM known k WHERE k.city = coalesce(s.city, 'Almaty') AND k.country = s.country)
    EXCEPT
    SELECT client_id, company_name, contact_name, email, phone, city, country FROM stored
)
SELECT * REPLACE (
    if(client_id IN (SELECT client_id FROM changed), DATE '2026-06-01', NULL) AS valid_to,
    client_id NOT IN (SELECT client_id FROM changed) AS is_current)
FROM stored
UNION ALL BY NAME
SELECT *, if(client_id IN (SELECT client_id FROM stored), 2, 1) AS scd_version,
       DATE '2026-06-01' AS valid_from, true AS is_current
FROM changed
