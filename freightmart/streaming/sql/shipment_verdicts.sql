-- Every shipment with either its measures or the code under which it is rejected.
SELECT shipment_id, status_key, scheduled_date_key, item_count, declared_value_total,
       days_in_transit
FROM ${loaded_shipments}
UNION ALL BY NAME
SELECT shipment_id, error_code FROM ${judged_shipments} WHERE error_code IS NOT NULL
