SELECT CASE WHEN day_of_month IS NOT NULL THEN 'day' WHEN month_num IS NOT NULL THEN 'month'
            WHEN quarter IS NOT NULL THEN 'quarter' WHEN year IS NOT NULL THEN 'year'
            ELSE 'total' END AS level,
       year, quarter, month_num, day_of_month, count(*) AS invoices, sum(amount) AS revenue
FROM (
    SELECT year(issued_at)::SMALLINT AS year, quarter(issued_at)::SMALLINT AS quarter,
           month(issued_at)::SMALLINT AS month_num, day(issued_at)::SMALLINT AS day_of_month, amount
    FROM ${loaded_invoices}
)
GROUP BY ROLLUP (year, quarter, month_num, day_of_month) HAVING count(*) > 0
