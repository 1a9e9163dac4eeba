WITH {{reports}}
SELECT state_id, polled_at AS "timestamp", {{flags}}, received_at AS processed_at
FROM reports
