WITH clients AS (
    SELECT client_id, company_name, count(*) AS shipments,
           sum(declared_value_total) AS declared_value
    FROM ${loaded_shipments} JOIN client_accounts USING (client_id) GROUP BY ALL
)
SELECT ranked_by,
       (row_number() OVER (
           PARTITION BY ranked_by
           ORDER BY if(ranked_by = 'shipments', shipments, declared_value) DESC NULLS LAST,
                    client_id))::INT AS position,
       clients.*
FROM clients, unnest(['shipments', 'declared_value']) AS rankings (ranked_by)
QUALIFY position <= 10
