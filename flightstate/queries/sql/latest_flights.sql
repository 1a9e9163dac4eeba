WITH {{dashboard}}
SELECT recency_rank, state_id, polled_at AS "timestamp", icao24, callsign, origin_country, longitude, latitude,
    baro_altitude AS altitude, velocity, vertical_rate, received_at AS processed_at
FROM latest
