WITH {{lake}},
counted AS (
    SELECT object_path, count(*) AS found, count(*) FILTER (is_state) AS whole,
        count(*) FILTER (is_state AND icao24 IS NULL) AS nameless
    FROM lake
    GROUP BY 1
)
SELECT object_path,
    CASE WHEN NOT is_poll_file THEN 'stray' WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN found IS NULL THEN 'empty' ELSE 'ok' END AS verdict,
    coalesce(found, 0) AS elements, coalesce(whole, 0) AS usable, coalesce(found - whole, 0) AS skipped,
    coalesce(nameless, 0) AS without_address,
    if(found > 0, nullif(min(object_path) OVER (PARTITION BY body, found), object_path), NULL) AS duplicate_of
FROM objects
LEFT JOIN counted USING (object_path)
