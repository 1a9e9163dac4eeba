WITH {{reports}}
SELECT first(state_id ORDER BY polled_at, state_id) AS state_id, icao24, time_position, latitude, longitude,
    first(baro_altitude ORDER BY polled_at, state_id) AS baro_altitude, min(polled_at) AS first_polled_at,
    max(polled_at) AS last_polled_at, count(*) AS reports
FROM positions
WHERE time_position IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY icao24, time_position, latitude, longitude
