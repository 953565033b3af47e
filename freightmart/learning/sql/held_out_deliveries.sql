-- The shipments whose days in transit are predicted.
SELECT shipment_id, (delivered_at::DATE - scheduled_date)::INT AS actual_days
FROM shipments WHERE scheduled_date >= DATE '2025-07-01' AND actual_days BETWEEN 0 AND 60
