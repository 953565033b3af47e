WITH accepted AS (
    FROM (SELECT DISTINCT * FROM change_feed)
    WHERE change_kind = 'client_signup'
      AND length(company_name) <= 200 AND length(email) <= 150 AND length(country) <= 100
      AND length(coalesce(contact_name, '')) <= 100 AND length(coalesce(phone, '')) <= 20
      AND length(coalesce(city, '')) <= 100 AND email NOT IN (SELECT email FROM client_accounts)
    QUALIFY change_id = min(change_id) OVER (PARTITION BY email)
)
SELECT change_id,
       row_number() OVER (ORDER BY change_id)
           + (SELECT coalesce(max(client_id), 0) FROM client_accounts) AS client_id,
       company_name, contact_name, email, phone, NULL::VARCHAR AS address, city, country,
       TIMESTAMP '2026-06-01' AS created_at, NULL::TIMESTAMP AS updated_at, 1 AS version
FROM accepted
