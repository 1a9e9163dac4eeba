WITH {{reports}},
counts AS (SELECT date_trunc('hour', polled_at) AS hour_start, count(*) AS load FROM positions GROUP BY 1),
hours AS (
    SELECT unnest(generate_series(min(hour_start) + INTERVAL 7 DAY, max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM counts
),
compared AS (
    SELECT hours.hour_start,
        coalesce(sum(load) FILTER (counts.hour_start = hours.hour_start), 0)::BIGINT AS flight_count,
        coalesce(sum(load) FILTER (counts.hour_start < hours.hour_start), 0) / 7 AS baseline
    FROM hours
    LEFT JOIN counts ON hour(counts.hour_start) = hour(hours.hour_start)
        AND counts.hour_start BETWEEN hours.hour_start - INTERVAL 7 DAY AND hours.hour_start
    GROUP BY 1
)
SELECT *, flight_count / nullif(baseline, 0) AS ratio,
    CASE WHEN flight_count > 2 * baseline THEN 'high' WHEN flight_count < baseline / 2 THEN 'low'
        ELSE 'normal' END AS verdict
FROM compared
