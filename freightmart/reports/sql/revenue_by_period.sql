WITH periods AS (
    SELECT grain, date_trunc(grain, issued_at)::DATE AS period_start, count(*) AS invoices,
           sum(amount) AS revenue
    FROM ${loaded_invoices}, unnest(['month', 'quarter', 'year']) AS grains (grain) GROUP BY ALL
)
SELECT p.*, b.revenue AS revenue_year_before
FROM periods p
LEFT JOIN periods b ON b.grain = p.grain AND b.period_start + INTERVAL 1 YEAR = p.period_start
