WITH {{messages}}
SELECT DISTINCT message_id, well_formed, "timestamp", {{feed_fields}}
FROM messages
