WITH {{page_flights}},
offers AS (
    SELECT poll_id, 1 AS preference, 'page' AS source, count(*) AS states_stored, count(*) AS messages_sent,
        {{lake_path}} AS lake_path
    FROM page_flights
    JOIN scraped_pages USING (poll_id)
    GROUP BY ALL
    UNION ALL
    SELECT poll_id, 2, 'api', len(states), len([state FOR state IN states IF json_array_length(state) >= 17]),
        {{lake_path}}
    FROM (SELECT *, json_extract(TRY_CAST(body AS JSON), '$.states[*]') AS states FROM api_polls)
    WHERE http_status = 200 AND len(states) > 0
    UNION ALL
    SELECT poll_id, 3, 'none', 0, 0, NULL
    FROM (SELECT poll_id FROM scraped_pages UNION SELECT poll_id FROM api_polls)
)
SELECT * EXCLUDE (preference)
FROM offers
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY preference) = 1
