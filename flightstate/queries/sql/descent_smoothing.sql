WITH {{reports}},
steps AS (
    SELECT *, if(vertical_rate < 0, -vertical_rate, 0) AS descent_rate,
        coalesce(micros - lag(micros) OVER track > 120e6, true) AS starts
    FROM positions
    WHERE vertical_rate IS NOT NULL
    {{track}}
),
runs AS (SELECT *, sum(starts::INTEGER) OVER track AS run FROM steps {{track}})
SELECT state_id, icao24, polled_at, descent_rate,
    list_reduce(list(descent_rate) OVER so_far, lambda smoothed, rate: 0.3 * rate + 0.7 * smoothed) AS smoothed_rate,
    row_number() OVER so_far AS run_length
FROM runs
WINDOW so_far AS (PARTITION BY icao24, run ORDER BY polled_at, state_id)
