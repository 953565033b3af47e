WITH stock AS (
    SELECT warehouse_id, day::DATE AS stock_date, count(*) AS lines, sum(volume) AS volume
    FROM (
        SELECT warehouse_id, volume_m3::DECIMAL(28, 3) * quantity AS volume,
               unnest(range(greatest(stored_at::DATE, DATE '2020-01-01'),
                            least(removed_at::DATE, DATE '2026-06-01'), INTERVAL 1 DAY)) AS day
        FROM warehouse_inventory LEFT JOIN shipment_items USING (item_id)
    )
    GROUP BY ALL
), days AS (
    SELECT warehouse_id, capacity_m3,
           unnest(range(DATE '2020-01-01', DATE '2026-06-01', INTERVAL 1 DAY))::DATE AS stock_date
    FROM warehouses
)
SELECT warehouse_id, stock_date, coalesce(lines, 0) AS lines_in_stock,
       coalesce(volume, 0) AS volume_m3,
       round((volume_m3 * 1000000)::HUGEINT
             // if(capacity_m3 > 0, capacity_m3 * 100, NULL)::HUGEINT * 0.01, 1)::DECIMAL(38, 1)
           AS occupancy_pct
FROM days LEFT JOIN stock USING (warehouse_id, stock_date)
