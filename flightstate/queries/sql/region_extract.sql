WITH {{reports}}
SELECT state_id, polled_at::DATE AS analysis_date, polled_at, icao24, callsign, origin_country, longitude, latitude,
    geo_altitude, velocity, {{inside}} AS in_vietnam
FROM reports
WHERE latitude BETWEEN -11 AND 29 AND longitude BETWEEN 92 AND 141
