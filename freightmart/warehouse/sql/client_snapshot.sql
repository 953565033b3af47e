-- The details of each client after its last complete update.
SELECT client_id, company_name, contact_name, email, phone, city, country
FROM change_feed
WHERE change_kind = 'client_update' AND client_id IS NOT NULL
  AND company_name IS NOT NULL AND email IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, change_id DESC) = 1
