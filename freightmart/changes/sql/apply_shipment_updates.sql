WITH last_updates AS (
    SELECT *, count(*) OVER (PARTITION BY shipment_id) AS updates
    FROM (SELECT DISTINCT * FROM change_feed)
    WHERE change_kind = 'shipment_update'
      AND status IN ('pending', 'in_transit', 'delivered', 'cancelled', 'returned')
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY changed_at, change_id) = updates
)
SELECT shipment_id, coalesce(u.status, s.status) AS status,
       if(updates > 0, u.delivered_at, s.delivered_at) AS delivered_at,
       coalesce(changed_at, updated_at) AS updated_at,
       (version + coalesce(updates, 0))::INT AS version
FROM shipments s LEFT JOIN last_updates u USING (shipment_id)
