WITH {{lake}}
SELECT folder_date, if(json_type(state) = 'OBJECT', 'named', 'vector') AS layout, entry.key AS field,
    CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number' ELSE lower(entry.type) END AS json_kind,
    count(*) AS occurrences, count(DISTINCT object_path) AS files
FROM elements, LATERAL json_each(state) AS entry
WHERE json_type(state) IN ('OBJECT', 'ARRAY')
GROUP BY 1, 2, 3, 4
