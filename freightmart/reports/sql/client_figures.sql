-- The true shipping and payment figures of every client in the dimension.
WITH shipped AS (
    SELECT client_id, count(*) AS shipments, sum(declared_value_total) AS cargo
    FROM ${loaded_shipments} GROUP BY ALL
), billed AS (
    SELECT client_id, count(*) AS invoices, sum(amount) AS invoiced,
           count(*) FILTER (status = 'paid') AS paid,
           count(*) FILTER (status = 'overdue') AS overdue,
           sum(days_to_pay) AS days, count(days_to_pay) AS measured
    FROM ${loaded_invoices} GROUP BY ALL
)
SELECT client_id, company_name, city, country, coalesce(shipments, 0) AS total_shipments,
       cargo AS total_cargo_value_kzt, invoiced AS total_invoiced_kzt,
       coalesce(invoices, 0) AS invoices_total, coalesce(paid, 0) AS invoices_paid,
       coalesce(overdue, 0) AS invoices_overdue,
       round(10000 * paid // nullif(invoices, 0) * 0.01, 1)::DECIMAL(4, 1) AS payment_rate_pct,
       round(100 * days // nullif(measured, 0) * 0.01, 1)::DECIMAL(12, 1) AS avg_days_to_pay
FROM ${first_client_versions}
LEFT JOIN shipped USING (client_id)
LEFT JOIN billed USING (client_id)
