WITH {{reports}}
SELECT state_id, icao24, if({{inside}}, 'entry', 'exit') AS crossing, polled_at,
    lag(polled_at) OVER track AS previous_polled_at, latitude, longitude
FROM timely
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
{{track}}
QUALIFY {{inside}} <> lag({{inside}}) OVER track
