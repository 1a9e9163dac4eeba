WITH {{dashboard}}
SELECT alert_rank, callsign, baro_altitude AS altitude, -vertical_rate AS descent_rate, origin_country,
    (SELECT count(*) FROM current_alerts) AS alert_count
FROM current_alerts
WHERE alert_rank <= 10
