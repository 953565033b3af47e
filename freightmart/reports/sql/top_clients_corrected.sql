SELECT client_id, company_name, city, total_shipments, total_weight_kg,
       (SELECT sum(amount) FROM invoices i WHERE i.client_id = c.client_id) AS total_invoiced_kzt,
       round((total_weight_kg * 1000)::HUGEINT // nullif(weighed, 0) * 0.001, 2)::DECIMAL(12, 2)
           AS avg_weight_per_shipment
FROM client_accounts c
JOIN (
    SELECT client_id, count(*) AS total_shipments, count(total_weight_kg) AS weighed,
           sum(total_weight_kg) AS total_weight_kg
    FROM shipments GROUP BY ALL
) USING (client_id)
ORDER BY total_shipments DESC, client_id LIMIT 10
