-- The shipment facts, without surrogate keys.
SELECT * EXCLUDE (error_code) FROM ${judged_shipments} WHERE error_code IS NULL
