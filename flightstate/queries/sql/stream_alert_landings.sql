WITH {{reports}}
SELECT alert.state_id, alert.icao24, alert.polled_at AS alerted_at, min(ground.polled_at) AS landed_at,
    min(ground.micros - alert.micros) / 1e6 AS seconds_to_ground
FROM (SELECT * FROM timely WHERE {{is_alert}}) AS alert
LEFT JOIN (SELECT * FROM timely WHERE on_ground) AS ground
    ON ground.icao24 = alert.icao24 AND ground.micros > alert.micros AND ground.micros <= alert.micros + 1200000000
GROUP BY 1, 2, 3
