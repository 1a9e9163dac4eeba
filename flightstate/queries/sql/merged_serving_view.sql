WITH {{lake}}, {{messages}},
cutoff AS (SELECT coalesce(max(appended_at)::DATE, DATE '9999-12-31') FROM messages),
layers AS (
    SELECT "timestamp", icao24, origin_country, NULL AS message_id FROM lake WHERE "timestamp" < (FROM cutoff)
    UNION ALL
    SELECT DISTINCT "timestamp", icao24, origin_country, message_id FROM messages WHERE "timestamp" >= (FROM cutoff)
)
SELECT date_trunc('week', "timestamp")::DATE AS week_start, origin_country,
    count(*) - count(message_id) AS batch_positions, count(message_id) AS speed_positions,
    count(DISTINCT icao24) AS unique_flights
FROM layers
WHERE icao24 IS NOT NULL
GROUP BY 1, 2
