WITH {{periods}}
SELECT grain, period_start, airline, count(*) AS positions, count(DISTINCT icao24) AS aircraft,
    count(*) / sum(count(*)) OVER period AS position_share,
    count(DISTINCT icao24) / sum(count(DISTINCT icao24)) OVER period AS aircraft_share
FROM periods
GROUP BY 1, 2, 3
WINDOW period AS (PARTITION BY grain, period_start)
