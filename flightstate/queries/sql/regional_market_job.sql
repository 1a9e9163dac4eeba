WITH {{lake}},
regional AS (
    SELECT * FROM lake WHERE icao24 IS NOT NULL AND latitude BETWEEN -11 AND 29 AND longitude BETWEEN 92 AND 141
),
operators AS (
    SELECT "timestamp", icao24, 'country' AS dimension, origin_country AS operator FROM regional
    UNION ALL
    SELECT "timestamp", icao24, 'airline', nullif(upper(regexp_extract(callsign, '^ *([A-Za-z]{3})', 1)), '')
    FROM regional
),
periods AS (SELECT *, unnest(['day', 'week']) AS grain FROM operators)
SELECT grain, date_trunc(grain, "timestamp")::DATE AS period_start, dimension, operator, count(*) AS positions,
    count(DISTINCT icao24) AS aircraft, positions / sum(positions) OVER period AS position_share,
    aircraft / sum(aircraft) OVER period AS aircraft_share, positions / if(grain = 'day', 86400, 604800) AS avg_density
FROM periods
GROUP BY 1, 2, 3, 4
WINDOW period AS (PARTITION BY grain, period_start, dimension)
