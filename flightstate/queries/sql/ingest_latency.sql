WITH {{reports}},
hours AS (
    SELECT date_trunc('hour', polled_at) AS hour_start, count(*) AS n, list(latency ORDER BY latency) AS sorted,
        avg((latency < 60)::INTEGER) AS on_time_share
    FROM reports
    GROUP BY 1
)
SELECT hour_start, n AS reports, sorted[(n * 50 + 99) // 100] AS p50_seconds,
    sorted[(n * 95 + 99) // 100] AS p95_seconds,
    sorted[(n * 99 + 99) // 100] AS p99_seconds, sorted[n] AS max_seconds, on_time_share
FROM hours
