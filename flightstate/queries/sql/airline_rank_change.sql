WITH {{reports}},
ranked AS (
    SELECT week_start, airline, count(DISTINCT icao24) AS aircraft,
        row_number() OVER (PARTITION BY week_start ORDER BY count(DISTINCT icao24) DESC, airline)::INTEGER AS week_rank
    FROM (SELECT *, date_trunc('week', polled_at)::DATE AS week_start FROM positions)
    WHERE airline IS NOT NULL AND {{inside}}
    GROUP BY 1, 2
)
SELECT ranked.*, earlier.week_rank AS previous_rank, earlier.aircraft AS previous_aircraft,
    earlier.week_rank - ranked.week_rank AS rank_gain
FROM ranked
LEFT JOIN ranked AS earlier ON earlier.airline = ranked.airline AND earlier.week_start = ranked.week_start - 7
WHERE ranked.week_rank <= 10
