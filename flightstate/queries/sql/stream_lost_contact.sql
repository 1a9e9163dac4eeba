WITH {{reports}}
SELECT state_id, icao24, polled_at AS last_heard_at, latitude, longitude, baro_altitude AS altitude, vertical_rate
FROM timely
{{track}}
QUALIFY NOT on_ground AND coalesce(lead(micros) OVER track, max(micros) OVER ()) - micros > 600e6
