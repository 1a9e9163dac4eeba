WITH RECURSIVE {{reports}},
alerts AS (SELECT * FROM positions WHERE {{is_alert}}),
notices AS (
    SELECT icao24, first(state_id ORDER BY received_at, state_id) AS state_id, min(received_at) AS notified_at,
        1::BIGINT AS notice_number
    FROM alerts
    GROUP BY icao24
    UNION ALL
    SELECT icao24, first(alerts.state_id ORDER BY received_at, alerts.state_id), min(received_at), notice_number + 1
    FROM notices
    JOIN alerts USING (icao24)
    WHERE received_at >= notified_at + INTERVAL 300 SECOND
    GROUP BY icao24, notice_number
)
SELECT state_id, icao24, notice_number, notified_at, callsign, baro_altitude AS altitude, -vertical_rate AS descent_rate
FROM notices
JOIN alerts USING (icao24, state_id)
