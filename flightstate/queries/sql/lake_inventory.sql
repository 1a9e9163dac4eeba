WITH {{lake}}
SELECT split_part(object_path, '/', 1) AS bucket, folder_date, hour(folder_time)::INTEGER AS hour, count(*) AS objects,
    count(*) FILTER (object_path LIKE '%.json') AS json_files, sum(strlen(body))::BIGINT AS total_bytes,
    min(strlen(body)) AS min_bytes, max(strlen(body)) AS max_bytes, max(modified_at) AT TIME ZONE 'UTC' AS last_modified
FROM objects
GROUP BY 1, 2, 3
