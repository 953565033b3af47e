SELECT DISTINCT shipment_id, p.event_id AS pickup_event_id, d.event_id AS delivery_event_id,
       p.occurred_at AS picked_up_at, d.occurred_at AS delivered_at,
       (epoch_us(d.occurred_at) - epoch_us(p.occurred_at)) // 1000000 AS transit_seconds
FROM delivery_events p JOIN delivery_events d USING (shipment_id)
WHERE p.event_type = 'picked_up' AND d.event_type = 'delivered'
  AND d.occurred_at BETWEEN p.occurred_at AND p.occurred_at + INTERVAL 336 HOUR
