WITH chains AS (
    SELECT shipment_id, list(event_type ORDER BY step) AS milestones
    FROM ${expected_events} GROUP BY ALL
), trails AS (
    SELECT shipment_id, list(event_type ORDER BY occurred_at, event_id) AS recorded
    FROM (SELECT DISTINCT * FROM delivery_events) GROUP BY ALL
), compared AS (
    SELECT *, list_filter(milestones, lambda step: NOT list_contains(trail, step)) AS missing
    FROM (SELECT shipment_id, milestones, coalesce(recorded, []) AS trail
          FROM chains LEFT JOIN trails USING (shipment_id))
)
SELECT shipment_id, status, len(trail) AS events, len(missing)::INT AS missing_steps,
       missing[1] AS first_missing, len(trail) - len(milestones) + len(missing) AS extra_events,
       CASE WHEN events = 0 THEN 'no_events' WHEN missing_steps > 0 THEN 'missing'
            WHEN extra_events > 0 THEN 'extra' WHEN trail != milestones THEN 'out_of_order'
            ELSE 'ok' END AS verdict
FROM compared JOIN shipments USING (shipment_id)
