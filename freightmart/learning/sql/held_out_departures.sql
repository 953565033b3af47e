-- The monthly departures from each warehouse that are forecast.
SELECT warehouse_id, month::DATE AS month_start,
       (SELECT count(*) FROM shipments
        WHERE origin_warehouse = warehouse_id AND date_trunc('month', scheduled_date) = month)
           AS actual_shipments
FROM warehouses, range(DATE '2025-12-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months (month)
