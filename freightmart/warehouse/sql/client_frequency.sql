SELECT *, shipments - lag(shipments) OVER (PARTITION BY client_id
                                           ORDER BY quarter_start, scd_version) AS shipments_change
FROM (
    SELECT client_id, scd_version, date_trunc('quarter', scheduled_date)::DATE AS quarter_start,
           count(*) AS shipments
    FROM ${client_as_of} WHERE scd_version IS NOT NULL GROUP BY ALL
)
