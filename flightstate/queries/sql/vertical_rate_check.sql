WITH {{reports}},
steps AS (
    SELECT *, (micros - lag(micros) OVER track) / 1e6 AS seconds,
        (baro_altitude - lag(baro_altitude) OVER track) / nullif(seconds, 0) AS derived
    FROM positions
    {{track}}
)
SELECT polled_at::DATE AS analysis_date, position_source, count(*) AS pairs,
    avg(abs(vertical_rate - derived)) AS mean_abs_error,
    count(*) FILTER (vertical_rate < -5 AND derived < -5) AS both_rapid,
    count(*) FILTER (vertical_rate < -5 AND derived >= -5) AS reported_only,
    count(*) FILTER (vertical_rate >= -5 AND derived < -5) AS derived_only
FROM steps
WHERE seconds <= 60 AND derived IS NOT NULL AND vertical_rate IS NOT NULL
GROUP BY 1, 2
