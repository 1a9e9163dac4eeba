WITH {{reports}}
SELECT state_id, icao24, polled_at, baro_altitude AS altitude,
    baro_altitude - lag(baro_altitude) OVER track AS delta_altitude,
    (micros - lag(micros) OVER track) / 1e6 AS delta_seconds,
    delta_altitude / nullif(delta_seconds, 0) AS derived_rate
FROM positions
{{track}}
