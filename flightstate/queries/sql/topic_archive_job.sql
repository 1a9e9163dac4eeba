SELECT date_trunc('hour', appended_at AT TIME ZONE 'UTC') AS hour_start, topic_partition, count(*) AS messages,
    min(message_id) AS first_message_id, max(message_id) AS last_message_id, count(*) - count(payload) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, max(appended_at) AT TIME ZONE 'UTC' AS last_appended_at
FROM (SELECT DISTINCT * FROM flight_messages)
GROUP BY 1, 2
