WITH {{reports}},
limits AS (
    SELECT *, unnest([300, 500, 3000]) AS min_altitude
    FROM (SELECT unnest([-3, -5, -8, -15]) AS rate_threshold)
),
followed AS (
    SELECT report.*, ground.micros - report.micros <= 1200e6 AS landed
    FROM (SELECT * FROM positions WHERE {{inside}}) AS report
    ASOF LEFT JOIN (SELECT * FROM positions WHERE on_ground) AS ground
        ON ground.icao24 = report.icao24 AND report.micros < ground.micros
)
SELECT rate_threshold, min_altitude, count(icao24) AS alerts, count(DISTINCT icao24) AS aircraft,
    count(*) FILTER (landed) AS landed_alerts, landed_alerts / nullif(alerts, 0) AS landed_share
FROM limits
LEFT JOIN followed ON vertical_rate < rate_threshold AND baro_altitude > min_altitude
GROUP BY 1, 2
