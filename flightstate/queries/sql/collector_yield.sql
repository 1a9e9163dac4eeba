WITH vectors AS (
    SELECT *, unnest(json_extract(TRY_CAST(body AS JSON), '$.states[*]')) AS state
    FROM (SELECT DISTINCT * FROM api_polls WHERE http_status = 200)
),
answered AS (
    SELECT collector_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS analysis_date, {{typed_fields}},
        icao24 || '|' || time_position || '|' || latitude || '|' || longitude AS fix
    FROM vectors
    WHERE json_array_length(state) >= 17
)
SELECT collector_id, analysis_date, count(*) AS states, count(DISTINCT fix) AS fixes,
    count(DISTINCT fix) FILTER (latitude BETWEEN -11 AND 29 AND longitude BETWEEN 92 AND 141) AS fixes_in_region,
    fixes_in_region / states AS useful_share
FROM answered
GROUP BY 1, 2
