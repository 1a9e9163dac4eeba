{{reports}},
periods AS (
    SELECT *, 'day' AS grain, polled_at::DATE AS period_start FROM positions
    UNION ALL
    SELECT *, 'week', date_trunc('week', polled_at)::DATE FROM positions
)
