WITH {{messages}}
SELECT message_id, topic_partition, appended_at, payload,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN NOT well_formed THEN 'malformed'
        WHEN coalesce(icao24, '') = '' THEN 'no_address' WHEN "timestamp" IS NULL THEN 'bad_time'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
        WHEN NOT {{on_globe}} THEN 'out_of_range' END AS reason
FROM messages
WHERE reason IS NOT NULL
