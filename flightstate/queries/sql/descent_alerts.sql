WITH {{reports}}
SELECT state_id, polled_at AS "timestamp", icao24, callsign, origin_country, longitude, latitude,
    baro_altitude AS altitude, -vertical_rate AS descent_rate
FROM reports
WHERE {{is_alert}}
