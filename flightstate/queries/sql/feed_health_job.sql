WITH requests AS (SELECT DISTINCT poll_id, fetched_at AT TIME ZONE 'UTC' AS asked_at, http_status FROM api_polls),
slotted AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, asked_at) AS slot_start FROM requests),
slots AS (
    SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 5 MINUTE)) AS slot_start
    FROM slotted
),
counted AS (
    SELECT slot_start, count(poll_id) AS polls,
        count(poll_id) FILTER (http_status IS DISTINCT FROM 200) AS failed_polls,
        max(asked_at) FILTER (http_status = 200) AS good_at
    FROM slots
    LEFT JOIN slotted USING (slot_start)
    GROUP BY 1
)
SELECT slot_start, polls, failed_polls,
    CASE WHEN polls = 0 THEN 'silent' WHEN polls > failed_polls THEN 'healthy' ELSE 'unhealthy' END AS status,
    max(good_at) OVER (ORDER BY slot_start) AS last_good_at,
    (epoch_us(slot_start + INTERVAL 5 MINUTE) - epoch_us(last_good_at)) / 1e6 AS age_seconds
FROM counted
