WITH firsts AS ${first_client_versions},
daily AS (
    SELECT c.client_id, c.company_name, c.contact_name, c.email, c.phone,
           coalesce(c.city, 'Almaty') AS city, c.country, changed_at::DATE AS valid_from
    FROM change_feed c JOIN firsts f ON f.client_id = c.client_id
    WHERE change_kind = 'client_update' AND changed_at::DATE > f.valid_from
      AND c.company_name IS NOT NULL AND c.email IS NOT NULL AND c.country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY c.client_id, changed_at::DATE ORDER BY changed_at DESC, change_id DESC) = 1
), versions AS (
    SELECT *, [company_name, contact_name, email, phone, city, country] AS details
    FROM (FROM daily UNION ALL BY NAME
          SELECT * EXCLUDE (scd_version, valid_to, is_current) FROM firsts)
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY client_id ORDER BY valid_from)
)
SELECT client_id, (row_number() OVER timeline)::INT AS scd_version,
       company_name, contact_name, email, phone, city, country, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW timeline AS (PARTITION BY client_id ORDER BY valid_from)
