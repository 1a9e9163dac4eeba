-- The serving table without its time of processing.
WITH {{messages}}
SELECT message_id, "timestamp", {{flags}}
FROM messages
