WITH vectors AS (
    SELECT *, unnest(states) AS state, (generate_subscripts(states, 1) - 1)::INTEGER AS state_index
    FROM (SELECT DISTINCT *, json_extract(TRY_CAST(body AS JSON), '$.states[*]') AS states FROM api_polls)
    WHERE http_status = 200
)
SELECT * REPLACE (regexp_replace(nullif(callsign, ''), {{outer_space}}, '', 'g') AS callsign)
FROM (
    SELECT poll_id, state_index, {{lake_path}} AS lake_path, fetched_at AT TIME ZONE 'UTC' AS "timestamp",
        {{typed_fields}}
    FROM vectors
    WHERE json_array_length(state) >= 17
)
