WITH {{lake}}, placed AS (SELECT * FROM lake WHERE icao24 IS NOT NULL)
SELECT folder_date AS run_date, 'airlines' AS report, "timestamp"::DATE AS analysis_date, origin_country,
    NULL::INTEGER AS hour, count(DISTINCT icao24) AS aircraft, count(*) AS positions, NULL::DOUBLE AS avg_density
FROM placed
GROUP BY 1, 3, 4
UNION ALL
SELECT folder_date, 'density', "timestamp"::DATE, NULL, hour("timestamp")::INTEGER, count(DISTINCT icao24), count(*),
    count(*) / 3600
FROM placed
GROUP BY 1, 3, 5
