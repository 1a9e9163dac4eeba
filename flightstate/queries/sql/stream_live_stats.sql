WITH {{reports}}
SELECT window_end, count(*) AS reports, count(DISTINCT [icao24]) AS active_aircraft, max(baro_altitude) AS max_altitude,
    avg(velocity) AS avg_velocity, count(*) FILTER ({{is_alert}}) AS alerts
FROM (SELECT *, date_trunc('minute', received_at) + to_minutes(unnest(range(1, 6))) AS window_end FROM reports)
GROUP BY 1
