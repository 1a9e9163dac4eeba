-- The descending reports, whether a landing followed, and whether they belong to the held-out days.
WITH {{reports}}, latest AS (SELECT max(polled_at) FROM reports)
SELECT example.state_id, coalesce(ground.micros - example.micros <= 600e6, false) AS landed,
    example.polled_at::DATE >= (FROM latest)::DATE - 3 AS is_test
FROM positions AS example
ASOF LEFT JOIN (SELECT icao24, micros FROM positions WHERE on_ground) AS ground
    ON ground.icao24 = example.icao24 AND example.micros < ground.micros
WHERE NOT on_ground AND vertical_rate < 0 AND baro_altitude IS NOT NULL AND velocity IS NOT NULL
    AND polled_at <= (FROM latest) - INTERVAL 600 SECOND
