SELECT invoice_id, client_id, amount, days_overdue,
       CASE WHEN days_overdue > 90 THEN '91+' WHEN days_overdue > 60 THEN '61-90'
            WHEN days_overdue > 30 THEN '31-60' WHEN days_overdue > 0 THEN '1-30'
            ELSE 'not_overdue' END AS overdue_category
FROM ${loaded_invoices}
