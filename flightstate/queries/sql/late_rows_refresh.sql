WITH {{reports}}
SELECT polled_at::DATE AS analysis_date, origin_country, count(DISTINCT icao24) AS unique_flights,
    count(*) AS total_positions, count(*) FILTER (received_at::DATE > polled_at::DATE) AS late_positions,
    count(DISTINCT received_at::DATE) AS loads, max(received_at)::DATE AS last_load_date
FROM positions
GROUP BY 1, 2
