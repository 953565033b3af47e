SELECT shipment_id, s.client_id, scheduled_date, scd_version, company_name, city, country
FROM shipments s
LEFT JOIN ${client_history} h
    ON h.client_id = s.client_id
   AND (scd_version = 1 OR valid_from <= scheduled_date)
   AND (valid_to IS NULL OR scheduled_date < valid_to)
