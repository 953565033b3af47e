-- Extends the chains that improved by one leg at a time, until none does.
WITH RECURSIVE direct AS MATERIALIZED (
    SELECT origin_city, dest_city, min(distance_km) AS direct_km
    FROM routes WHERE distance_km > 0 AND origin_city != dest_city GROUP BY ALL
), best (origin_city, dest_city, distance_km, legs) USING KEY (origin_city, dest_city) AS (
    SELECT origin_city, dest_city, direct_km::DECIMAL(20, 2), 1 FROM direct
    UNION ALL
    SELECT b.origin_city, d.dest_city, min(b.distance_km + direct_km), min(b.legs) + 1
    FROM best b
    JOIN direct d ON d.origin_city = b.dest_city AND d.dest_city != b.origin_city
    LEFT JOIN recurring.best known
        ON known.origin_city = b.origin_city AND known.dest_city = d.dest_city
    WHERE known.legs IS NULL OR b.distance_km + direct_km < known.distance_km
    GROUP BY ALL
)
SELECT * FROM best LEFT JOIN direct USING (origin_city, dest_city)
