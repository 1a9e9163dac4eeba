WITH {{lake}}, {{messages}},
layers AS (
    SELECT "timestamp", icao24, true AS in_batch FROM lake
    UNION ALL
    SELECT "timestamp", icao24, false FROM messages
)
SELECT date_trunc('hour', "timestamp") AS hour_start,
    count(*) FILTER (in_batch) AS batch_positions, count(*) FILTER (NOT in_batch) AS speed_positions,
    count(DISTINCT icao24) FILTER (in_batch) AS batch_aircraft,
    count(DISTINCT icao24) FILTER (NOT in_batch) AS speed_aircraft,
    speed_positions - batch_positions AS difference,
    CASE WHEN speed_positions = 0 THEN 'batch_only' WHEN batch_positions = 0 THEN 'speed_only'
        WHEN difference = 0 AND batch_aircraft = speed_aircraft THEN 'match' ELSE 'differs' END AS status
FROM layers
WHERE icao24 IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1
