WITH flown AS (
    SELECT * REPLACE (polled_at AT TIME ZONE 'UTC' AS polled_at, {{flight_sign}} AS callsign), {{is_alert}} AS is_alert
    FROM approach_states
    WHERE icao24 IS NOT NULL
),
pairs AS (
    SELECT low.state_id, icao24, callsign, low.polled_at, low.latitude, low.longitude, low.baro_altitude, other,
        (epoch_us(other.polled_at) - epoch_us(low.polled_at)) / 1e6 AS later,
        if(NOT other.on_ground AND abs(later) <= 180, other.baro_altitude - low.baro_altitude, NULL) AS higher
    FROM flown low
    JOIN flown other USING (icao24, callsign)
    WHERE NOT low.on_ground AND low.baro_altitude < 1000 AND later BETWEEN -600 AND 1800
)
SELECT state_id, icao24, callsign, polled_at, latitude, longitude, baro_altitude,
    count(*) FILTER (later <= 0 AND other.is_alert) AS alerts,
    min(other.polled_at) FILTER (later >= 0 AND other.on_ground) AS landed_at
FROM pairs
GROUP BY ALL
HAVING count(*) FILTER (abs(later) <= 180 AND other.on_ground) = 0
    AND first(other.state_id ORDER BY higher NULLS LAST, later, other.state_id) = state_id
    AND bool_or(higher BETWEEN 150 AND 3000 AND later < 0 AND other.vertical_rate < -2)
    AND bool_or(higher BETWEEN 150 AND 3000 AND later > 0 AND other.vertical_rate > 2)
