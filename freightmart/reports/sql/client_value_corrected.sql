SELECT * FROM ${client_figures} ORDER BY total_invoiced_kzt DESC NULLS LAST, client_id LIMIT 20
