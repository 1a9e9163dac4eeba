WITH {{reports}}
SELECT polled_at::DATE AS analysis_date, origin_country, count(DISTINCT icao24) AS unique_flights,
    count(*) AS total_positions
FROM positions
GROUP BY 1, 2
