WITH {{reports}},
airborne AS (SELECT * FROM located WHERE NOT on_ground AND baro_altitude > 500),
others AS (
    SELECT polled_at, state_id AS other_id, icao24 AS other_icao24, latitude AS other_latitude,
        longitude AS other_longitude, baro_altitude AS other_altitude
    FROM airborne
),
pairs AS (SELECT *, {{metres}} AS metres FROM airborne JOIN others USING (polled_at))
SELECT state_id, icao24, polled_at, count(DISTINCT other_icao24) AS close_aircraft,
    first(other_id ORDER BY metres, other_id) AS nearest_state_id,
    first(other_icao24 ORDER BY metres, other_id) AS nearest_icao24, min(metres) AS distance_m
FROM pairs
WHERE icao24 <> other_icao24 AND abs(baro_altitude - other_altitude) < 300 AND metres < 9260
GROUP BY 1, 2, 3
