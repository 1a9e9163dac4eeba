WITH vectors AS (
    SELECT fetched_at, unnest(json_extract(TRY_CAST(body AS JSON), '$.states[*]')) AS state
    FROM (SELECT DISTINCT * FROM api_polls WHERE http_status = 200)
)
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS flight_count,
    count(DISTINCT icao24) AS unique_aircraft, count(*) AS served_positions,
    count(*) FILTER ({{inside}}) AS airspace_positions, count(*) FILTER ({{is_alert}}) AS alerts
FROM (SELECT fetched_at, {{typed_fields}} FROM vectors WHERE json_array_length(state) >= 17)
WHERE icao24 IS NOT NULL
GROUP BY 1
