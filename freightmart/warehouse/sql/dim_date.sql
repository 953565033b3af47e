SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date,
       dayofweek(d)::SMALLINT AS day_of_week, dayname(d) AS day_name,
       day(d)::SMALLINT AS day_of_month, dayofyear(d)::SMALLINT AS day_of_year,
       weekofyear(d)::SMALLINT AS week_of_year, month(d)::SMALLINT AS month_num,
       monthname(d) AS month_name, quarter(d)::SMALLINT AS quarter, year(d)::SMALLINT AS year,
       isodow(d) > 5 AS is_weekend, false AS is_holiday,
       (SELECT count(*) FROM shipments WHERE scheduled_date = d::DATE) AS shipments_scheduled
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) AS days (d)
