SELECT * REPLACE ((total_invoiced_kzt * total_shipments)::DECIMAL(38, 2) AS total_invoiced_kzt)
FROM ${top_clients_corrected}
ORDER BY total_shipments DESC, client_id
