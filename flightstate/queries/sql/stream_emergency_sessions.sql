WITH {{reports}},
steps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY icao24, squawk ORDER BY micros, state_id) > 900e6 AS starts
    FROM timely
    WHERE squawk IN ('7500', '7600', '7700')
),
numbered AS (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY icao24, squawk ORDER BY micros, state_id) AS incident FROM steps
)
SELECT icao24, squawk, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS reports,
    min(baro_altitude) AS min_altitude, min(vertical_rate) AS min_vertical_rate
FROM numbered
GROUP BY icao24, squawk, incident
