WITH {{reports}},
fitted AS (
    SELECT *, count(geo_altitude) OVER same_day AS training_rows,
        count(DISTINCT baro_altitude) FILTER (geo_altitude IS NOT NULL) OVER same_day > 1 AS has_line,
        if(has_line, regr_slope(geo_altitude, baro_altitude) OVER same_day, NULL) AS slope,
        if(has_line, regr_intercept(geo_altitude, baro_altitude) OVER same_day, NULL) AS intercept
    FROM reports
    WHERE baro_altitude IS NOT NULL
    WINDOW same_day AS (PARTITION BY polled_at::DATE)
)
SELECT state_id, polled_at::DATE AS analysis_date, training_rows, slope, intercept,
    intercept + slope * baro_altitude AS geo_estimate
FROM fitted
WHERE geo_altitude IS NULL
