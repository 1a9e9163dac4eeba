WITH {{lake}}
SELECT object_path, state_index, if(json_type(state) = 'OBJECT', 'named', 'vector') AS layout,
    CASE WHEN own_time IS NOT NULL THEN 'state' WHEN document_time IS NOT NULL THEN 'document'
        ELSE 'folder' END AS ts_source,
    "timestamp", {{feed_fields}}
FROM lake
WHERE is_state
