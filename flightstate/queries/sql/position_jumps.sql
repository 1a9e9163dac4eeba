WITH {{reports}},
steps AS (
    SELECT *, lag(state_id) OVER track AS previous_state_id, (micros - lag(micros) OVER track) / 1e6 AS elapsed_seconds,
        lag(latitude) OVER track AS other_latitude, lag(longitude) OVER track AS other_longitude
    FROM located
    {{track}}
)
SELECT state_id, previous_state_id, icao24, polled_at, {{metres}} AS distance_m, elapsed_seconds
FROM steps
WHERE distance_m > 5000 + 400 * elapsed_seconds
