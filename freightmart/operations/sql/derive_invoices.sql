SELECT shipment_id, client_id, round(total_value * 0.08, 2)::DECIMAL(38, 2) AS amount,
       'KZT' AS currency, scheduled_date AS issued_at, scheduled_date + 30 AS due_at,
       if(s.status = 'delivered', delivered_at::DATE, NULL) AS paid_at,
       CASE WHEN s.status = 'delivered' THEN 'paid' WHEN due_at < DATE '2026-06-01' THEN 'overdue'
            ELSE 'unpaid' END AS status
FROM shipments s JOIN ${shipment_totals} USING (shipment_id)
WHERE total_value IS NOT NULL
