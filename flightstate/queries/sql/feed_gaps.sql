WITH {{reports}}
SELECT lag(polled_at) OVER (ORDER BY polled_at) AS gap_start, polled_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM reports
QUALIFY gap_seconds > 60
