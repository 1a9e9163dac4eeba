WINDOW track AS (PARTITION BY icao24 ORDER BY polled_at, state_id)
