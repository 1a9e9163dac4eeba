WITH {{reports}}
SELECT unnest(['json', 'parquet']) AS file_format, polled_at, year(polled_at)::INTEGER AS year,
    month(polled_at)::INTEGER AS month, day(polled_at)::INTEGER AS day, hour(polled_at)::INTEGER AS hour,
    count(*) AS states, count(latitude + longitude) AS positioned,
    first(icao24 ORDER BY state_id) AS first_icao24, last(icao24 ORDER BY state_id) AS last_icao24
FROM reports
GROUP BY polled_at
