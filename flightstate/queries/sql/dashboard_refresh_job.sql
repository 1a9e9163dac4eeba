WITH {{dashboard}}
SELECT (SELECT as_of FROM moment) AS as_of, count(*) AS flights_shown, count(DISTINCT [icao24]) AS active_aircraft,
    max(baro_altitude) AS max_altitude, avg(velocity) AS avg_velocity, count(latitude + longitude) AS marker_count,
    (SELECT count(*) FROM current_alerts) AS alert_count
FROM latest
HAVING count(*) > 0
