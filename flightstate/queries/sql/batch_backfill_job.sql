WITH {{lake}}
SELECT "timestamp"::DATE AS analysis_date, hour("timestamp")::INTEGER AS hour, count(*) AS flight_count,
    count(DISTINCT icao24) AS unique_aircraft, count(*) / 3600 AS avg_density,
    count(DISTINCT folder_date) AS folder_dates
FROM lake
WHERE icao24 IS NOT NULL
GROUP BY 1, 2
