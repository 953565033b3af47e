SELECT employee_key, role_key, count(*) AS shipments, sum(share) AS shipment_share,
       sum(share * total_weight_kg) AS weight_share_kg
FROM (SELECT *, event_count / sum(event_count) OVER (PARTITION BY shipment_id) AS share
      FROM ${shipment_handlers})
JOIN shipments USING (shipment_id)
GROUP BY ALL
