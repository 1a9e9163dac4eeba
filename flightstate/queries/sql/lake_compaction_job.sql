-- Holds while a day's states fit into one output file.
WITH {{lake}}
SELECT folder_date, count(DISTINCT object_path) AS source_files, count(*) AS states, count(DISTINCT icao24) AS aircraft,
    min("timestamp") AS first_time, max("timestamp") AS last_time, avg(baro_altitude) AS avg_altitude,
    1::BIGINT AS output_files
FROM lake
WHERE is_state
GROUP BY 1
