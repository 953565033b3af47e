-- Version 1 of every client whose place is known.
SELECT client_id, 1 AS scd_version, company_name, contact_name, email, phone, p.city, p.country,
       created_at::DATE AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM client_accounts c
JOIN ${places} p ON p.city = coalesce(c.city, 'Almaty') AND p.country = c.country
