WITH {{reports}}
SELECT sensor_id, count(*) AS reports, count(*) FILTER (list_unique(sensors) = 1) AS sole_reports,
    count(DISTINCT icao24) AS aircraft, min(polled_at) AS first_heard, max(polled_at) AS last_heard,
    count(DISTINCT polled_at::DATE) AS active_days
FROM (SELECT *, unnest(list_distinct(sensors)) AS sensor_id FROM reports)
WHERE sensor_id IS NOT NULL
GROUP BY 1
