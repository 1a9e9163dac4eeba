WITH {{reports}}
SELECT polled_at::DATE AS analysis_date, hour(polled_at)::INTEGER AS hour, count(*) AS flight_count,
    count(DISTINCT icao24) AS unique_aircraft, count(*) / 3600 AS avg_density
FROM positions
GROUP BY 1, 2
