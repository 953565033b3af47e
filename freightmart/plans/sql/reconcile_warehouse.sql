WITH judged (source_table, day, measure, error_code) AS (
    SELECT 'shipments', scheduled_date, total_weight_kg, error_code FROM ${judged_shipments}
    UNION ALL
    SELECT 'invoices', issued_at, amount, error_code FROM ${judged_invoices}
)
SELECT source_table, date_trunc('month', day)::DATE AS month_start,
       count(*) AS source_rows, count(*) - count(error_code) AS loaded_rows,
       count(error_code) AS rejected_rows,
       coalesce(sum(measure), 0) AS source_total,
       coalesce(sum(measure) FILTER (error_code IS NULL), 0) AS loaded_total,
       coalesce(sum(measure) FILTER (error_code IS NOT NULL), 0) AS rejected_total
FROM judged GROUP BY ALL
