SELECT client_id, month_end, count(*) AS open_invoices, sum(amount) AS open_amount,
       coalesce(sum(amount) FILTER (due_at < month_end), 0) AS past_due_amount
FROM ${loaded_invoices},
     (SELECT last_day(m) AS month_end
      FROM range(DATE '2020-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months (m))
WHERE status != 'cancelled' AND NOT (status = 'paid' AND paid_at IS NULL)
  AND issued_at <= month_end AND (paid_at IS NULL OR paid_at > month_end)
GROUP BY ALL
