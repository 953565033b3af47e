WITH inflated AS (
    SELECT * REPLACE (
        (total_cargo_value_kzt * greatest(invoices_total, 1))::DECIMAL(38, 2)
            AS total_cargo_value_kzt,
        (total_invoiced_kzt * greatest(total_shipments, 1))::DECIMAL(38, 2) AS total_invoiced_kzt,
        invoices_total * greatest(total_shipments, 1) AS invoices_total,
        invoices_paid * greatest(total_shipments, 1) AS invoices_paid,
        invoices_overdue * greatest(total_shipments, 1) AS invoices_overdue)
    FROM ${client_figures}
)
SELECT * FROM inflated ORDER BY total_invoiced_kzt DESC NULLS LAST, client_id LIMIT 20
