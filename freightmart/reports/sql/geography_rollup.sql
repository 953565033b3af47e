SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END
           AS level,
       country, city, count(*) AS clients,
       coalesce(sum(total_shipments), 0)::BIGINT AS shipments,
       coalesce(sum(invoices_total), 0)::BIGINT AS invoices, sum(total_invoiced_kzt) AS revenue
FROM ${client_figures} GROUP BY ROLLUP (country, city)
