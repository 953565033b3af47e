-- The invoice facts, without surrogate keys.
SELECT * EXCLUDE (error_code) FROM ${judged_invoices} WHERE error_code IS NULL
