WITH {{reports}},
slotted AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, received_at) AS slot_start FROM reports),
slots AS (
    SELECT unnest(generate_series(min(slot_start), max(slot_start) + INTERVAL 15 MINUTE, INTERVAL 5 MINUTE))
        AS slot_start
    FROM slotted
)
SELECT slot_start, count(state_id) AS rows_stored, max(max(received_at)) OVER (ORDER BY slot_start) AS last_stored_at,
    max(max(polled_at)) OVER (ORDER BY slot_start) AS newest_polled_at,
    (epoch_us(slot_start + INTERVAL 5 MINUTE) - epoch_us(newest_polled_at)) / 1e6 AS age_seconds,
    CASE WHEN rows_stored = 0 THEN 'silent' WHEN age_seconds >= 60 THEN 'stale' ELSE 'healthy' END AS status
FROM slots
LEFT JOIN slotted USING (slot_start)
GROUP BY 1
