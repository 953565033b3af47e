WITH chains (status, milestones) AS (
    VALUES ('pending', 'created'),
           ('in_transit',
            'created picked_up arrived_warehouse departed_warehouse out_for_delivery'),
           ('delivered',
            'created picked_up arrived_warehouse departed_warehouse out_for_delivery delivered'),
           ('cancelled', 'created cancelled'),
           ('returned', 'created picked_up out_for_delivery failed_attempt returned')
)
SELECT shipment_id, generate_subscripts(split(milestones, ' '), 1)::INT AS step,
       unnest(split(milestones, ' ')) AS event_type
FROM shipments JOIN chains USING (status)
