WITH {{reports}},
hours AS (
    SELECT dimension, "operator", date_trunc('hour', polled_at) AS hour_start, count(*) AS load,
        count(DISTINCT icao24) AS aircraft
    FROM (
        SELECT *, unnest(['country', 'airline']) AS dimension, unnest([origin_country, airline]) AS "operator"
        FROM positions
    )
    GROUP BY 1, 2, 3
)
SELECT dimension, "operator", date_trunc('week', hour_start)::DATE AS week_start, sum(load)::BIGINT AS positions,
    count(*) AS active_hours, sum(load) / (count(*) * 3600) AS avg_density, avg(aircraft) AS avg_hourly_aircraft
FROM hours
GROUP BY 1, 2, 3
