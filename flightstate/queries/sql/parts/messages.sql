messages AS (
    SELECT * REPLACE (appended_at AT TIME ZONE 'UTC' AS appended_at),
        state IS NOT NULL AS well_formed,
        {{state_time}} AS "timestamp",
        {{typed_fields}}
    FROM (
        SELECT *, if(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', TRY_CAST(payload AS JSON), NULL) AS state
        FROM flight_messages
    )
)
