-- The listing of all dates without the objects' times, which are the store's own.
SELECT object_path, split_part(object_path, '/', 1) AS bucket,
    try_strptime(regexp_extract(object_path, '^[^/]+/(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d')::DATE AS folder_date,
    TRY_CAST(regexp_extract(object_path, '^(?:[^/]+/){4}([01]\d|2[0-3])/', 1) AS INTEGER) AS hour,
    strlen(body) AS size_bytes
FROM lake_files
WHERE folder_date IS NOT NULL
