WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT client_id, 'email ' || translate(regexp_replace(email, '^ +| +\z', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM client_accounts WHERE contact != 'email '
    UNION ALL
    SELECT client_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM client_accounts WHERE length(contact) >= 7
), labels (client_id, group_id) USING KEY (client_id) AS (
    SELECT client_id, client_id FROM client_accounts
    UNION ALL
    SELECT c.client_id, min(offer)
    FROM (SELECT contact, min(group_id) AS offer FROM labels JOIN contacts USING (client_id)
          GROUP BY ALL)
    JOIN contacts c USING (contact)
    JOIN recurring.labels known ON known.client_id = c.client_id
    WHERE offer < known.group_id GROUP BY ALL
)
SELECT client_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
