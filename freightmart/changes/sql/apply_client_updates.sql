-- Tries the sound updates one by one, carrying along the email of every client.
WITH RECURSIVE clients AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY client_id) AS place FROM client_accounts
), updates AS MATERIALIZED (
    SELECT u.*, place,
           (length(u.company_name) <= 200 AND length(u.email) <= 150 AND length(u.country) <= 100
            AND length(coalesce(u.contact_name, '')) <= 100 AND length(coalesce(u.phone, '')) <= 20
            AND length(coalesce(u.city, '')) <= 100) IS true AS sound,
           row_number() OVER (PARTITION BY sound ORDER BY changed_at, change_id, feed) AS turn
    FROM (SELECT *, 1 AS feed FROM change_feed UNION BY NAME SELECT *, 2 AS feed FROM edit_feed) u
    JOIN clients USING (client_id)
    WHERE change_kind = 'client_update'
), states AS (
    SELECT 0::BIGINT AS turn, false AS accepted, list(email ORDER BY place) AS emails FROM clients
    UNION ALL
    SELECT u.turn, emails[place] = email OR NOT list_contains(emails, email),
           if(list_contains(emails, email), emails,
              emails[:place - 1] || [email] || emails[place + 1:])
    FROM states s JOIN updates u ON sound AND u.turn = s.turn + 1
), outcomes AS (
    SELECT client_id, count(*) AS tried, count(*) FILTER (accepted) AS applied,
           arg_max(u, u.turn) FILTER (accepted) AS last
    FROM updates u LEFT JOIN (SELECT turn, accepted FROM states) s ON sound AND s.turn = u.turn
    GROUP BY ALL
)
SELECT client_id, coalesce(last.company_name, company_name) AS company_name,
       if(applied > 0, last.contact_name, contact_name) AS contact_name,
       coalesce(last.email, email) AS email, if(applied > 0, last.phone, phone) AS phone,
       if(applied > 0, last.city, city) AS city, coalesce(last.country, country) AS country,
       coalesce(last.changed_at, updated_at) AS updated_at,
       (version + coalesce(applied, 0))::INT AS version,
       coalesce(applied, 0) AS applied, coalesce(tried - applied, 0) AS refused
FROM client_accounts LEFT JOIN outcomes USING (client_id)
