{{reports}},
moment AS (SELECT max(received_at) AS as_of FROM reports),
latest AS (
    SELECT *, row_number() OVER (ORDER BY received_at DESC, polled_at DESC, state_id DESC)::INTEGER AS recency_rank
    FROM reports
    WHERE received_at >= (SELECT as_of FROM moment) - INTERVAL 5 MINUTE
    QUALIFY recency_rank <= 500
),
current_alerts AS (
    SELECT *, row_number() OVER (ORDER BY vertical_rate, state_id)::INTEGER AS alert_rank
    FROM reports
    WHERE received_at >= (SELECT as_of FROM moment) - INTERVAL 1 MINUTE AND {{is_alert}}
)
