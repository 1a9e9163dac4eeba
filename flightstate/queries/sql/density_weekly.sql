WITH {{reports}},
hours AS (
    SELECT date_trunc('week', polled_at)::DATE AS week_start, date_trunc('hour', polled_at) AS hour_start,
        count(*) AS load, count(DISTINCT icao24) AS aircraft
    FROM positions
    GROUP BY 1, 2
),
weeks AS (
    SELECT date_trunc('week', polled_at)::DATE AS week_start, count(*) AS positions,
        count(DISTINCT icao24) AS unique_aircraft
    FROM positions
    GROUP BY 1
)
SELECT weeks.*, count(*) AS active_hours, avg(load) AS avg_hourly_positions, avg(aircraft) AS avg_hourly_aircraft,
    first(hour_start ORDER BY load DESC, hour_start) AS peak_hour, max(load) AS peak_positions
FROM weeks
JOIN hours USING (week_start)
GROUP BY ALL
