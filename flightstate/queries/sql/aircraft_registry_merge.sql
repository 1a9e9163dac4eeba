WITH {{reports}}
SELECT icao24, min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(*) AS reports,
    arg_max(callsign, (polled_at, state_id)) AS callsign,
    arg_max(origin_country, (polled_at, state_id)) AS origin_country,
    arg_max(squawk, (polled_at, state_id)) AS squawk
FROM positions
GROUP BY 1
