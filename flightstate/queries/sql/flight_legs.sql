WITH {{legs}}
SELECT icao24, leg_number, arg_min(nullif(trim(callsign, ' '), ''), (polled_at, state_id)) AS callsign,
    min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS reports,
    sum(if(starts, 0, {{metres}})) AS distance_m, max(baro_altitude) AS max_altitude
FROM legs
GROUP BY 1, 2
