WITH {{reports}}
SELECT grouping(analysis_date, origin_country, airline)::INTEGER AS rolled_up, analysis_date, origin_country, airline,
    count(*) AS positions, count(DISTINCT icao24) AS aircraft
FROM (SELECT *, polled_at::DATE AS analysis_date FROM positions)
GROUP BY CUBE (analysis_date, origin_country, airline)
HAVING count(*) > 0
