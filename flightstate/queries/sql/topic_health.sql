WITH {{messages}},
lags AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, appended_at) AS slot_start,
        (epoch_us(appended_at) - epoch_us("timestamp")) / 1e6 AS lag
    FROM messages
),
slots AS (
    SELECT unnest(generate_series(min(slot_start), max(slot_start) + INTERVAL 15 MINUTE, INTERVAL 5 MINUTE))
        AS slot_start
    FROM lags
),
counted AS (
    SELECT slot_start, count(DISTINCT message_id) AS messages,
        count(message_id) - count(DISTINCT message_id) AS redelivered,
        count(DISTINCT message_id) FILTER (lag IS NULL) AS undated,
        count(DISTINCT message_id) FILTER (lag >= 60) AS late, max(lag) AS max_lag_seconds,
        max(max(appended_at)) OVER (ORDER BY slot_start) AS last_message_at
    FROM slots
    LEFT JOIN lags USING (slot_start)
    GROUP BY 1
)
SELECT *, (epoch_us(slot_start + INTERVAL 5 MINUTE) - epoch_us(last_message_at)) / 1e6 AS age_seconds,
    CASE WHEN messages = 0 THEN 'silent' WHEN undated > messages / 2 THEN 'garbled'
        WHEN late > messages / 2 THEN 'lagging' WHEN redelivered > messages / 2 THEN 'repeating' ELSE 'healthy'
    END AS status
FROM counted
