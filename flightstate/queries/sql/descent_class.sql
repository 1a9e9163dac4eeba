WITH {{reports}}
SELECT polled_at::DATE AS analysis_date,
    CASE WHEN squawk = '7700' THEN 'emergency' WHEN baro_altitude <= 3000 THEN 'landing'
        ELSE 'descent' END AS descent_class,
    count(*) AS alerts, count(DISTINCT icao24) AS aircraft, max(-vertical_rate) AS max_descent_rate
FROM reports
WHERE {{is_alert}}
GROUP BY 1, 2
