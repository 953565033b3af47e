SELECT grain, date_trunc(grain, scheduled_date)::DATE AS period_start, count(*) AS shipments,
       sum(total_weight_kg) AS total_weight_kg, sum(total_volume_m3) AS total_volume_m3
FROM ${loaded_shipments}, unnest(['month', 'quarter', 'year']) AS grains (grain) GROUP BY ALL
