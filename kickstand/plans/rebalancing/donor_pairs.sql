WITH receivers AS (FROM {{ station_risk_ranking }} WHERE risk = 'empty'),
donors AS (
    SELECT station_id AS donor_id, ceil((bikes_now - docks_now) / 2)::INT AS spare_bikes
    FROM {{ station_outlook }} ANTI JOIN receivers USING (station_id)
    WHERE is_installed AND bikes_now > docks_now
        AND observed_at >= {{ latest_ingest }} - INTERVAL 20 MINUTE
)
SELECT station_id, position, floor((docks_now - bikes_now) / 2)::INT AS need, donor_id, metres,
    spare_bikes
FROM {{ station_distances }} JOIN receivers ON here = station_id JOIN donors ON there = donor_id
WHERE metres <= 1000
