-- The bridge from shipments to employees, without surrogate keys.
SELECT * EXCLUDE (error_code) FROM ${judged_handlers} WHERE error_code IS NULL
