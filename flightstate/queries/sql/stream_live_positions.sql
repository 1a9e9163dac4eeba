WITH {{reports}}
SELECT icao24, state_id, polled_at, callsign, longitude, latitude, baro_altitude AS altitude, velocity, true_track,
    {{inside}} AS in_vietnam
FROM positions
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
{{track}}
QUALIFY lead(state_id) OVER track IS NULL
