WITH {{dashboard}}
SELECT alert_rank, state_id, polled_at AS "timestamp", icao24, callsign, origin_country, longitude, latitude,
    baro_altitude AS altitude, -vertical_rate AS descent_rate, received_at AS processed_at
FROM current_alerts
