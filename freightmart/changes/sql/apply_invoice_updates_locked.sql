-- Tries the edits of each invoice one by one.
WITH RECURSIVE edits AS MATERIALIZED (
    SELECT invoice_id, status, paid_at, changed_at,
           if(status IN ('unpaid', 'paid', 'overdue', 'cancelled'), base_version, NULL) AS made_on,
           row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at, change_id) AS turn
    FROM (SELECT DISTINCT * FROM change_feed) WHERE change_kind = 'invoice_update'
), states AS (
    SELECT invoice_id, status, paid_at, updated_at, version, 0::BIGINT AS applied,
           0::BIGINT AS tried
    FROM invoices
    UNION ALL
    SELECT s.invoice_id, if(made_on = version, e.status, s.status),
           if(made_on = version, e.paid_at, s.paid_at),
           if(made_on = version, changed_at, updated_at), version + if(made_on = version, 1, 0),
           applied + if(made_on = version, 1, 0), turn
    FROM states s JOIN edits e ON e.invoice_id = s.invoice_id AND turn = tried + 1
)
SELECT * EXCLUDE (tried), tried - applied AS refused
FROM states QUALIFY tried = max(tried) OVER (PARTITION BY invoice_id)
