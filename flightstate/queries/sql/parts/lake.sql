objects AS (
    SELECT *,
        try_strptime(regexp_extract(object_path, '^[^/]+/(\d{4}/\d\d/\d\d/\d\d)/[^/]+$', 1), '%Y/%m/%d/%H')
            AS folder_time,
        folder_time::DATE AS folder_date,
        folder_time IS NOT NULL AND object_path LIKE '%.json' AS is_poll_file,
        TRY_CAST(body AS JSON) AS document
    FROM lake_files
),
elements AS (
    SELECT object_path, folder_time, folder_date,
        make_timestamp(TRY_CAST(document ->> '$.time' AS BIGINT) * 1000000) AS document_time,
        unnest(json_extract(document, '$.states[*]')) AS state,
        (generate_subscripts(json_extract(document, '$.states[*]'), 1) - 1)::INTEGER AS state_index
    FROM objects
    WHERE is_poll_file
),
lake AS (
    SELECT *,
        json_type(state) = 'OBJECT' OR json_array_length(state) >= 17 AS is_state,
        {{state_time}} AS own_time,
        coalesce(own_time, document_time, folder_time) AS "timestamp",
        {{typed_fields}}
    FROM elements
)
