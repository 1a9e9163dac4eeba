{{legs}},
trips AS (
    SELECT icao24,
        first([floor(latitude), floor(longitude)]::INTEGER[] ORDER BY polled_at, state_id) AS origin,
        last([floor(latitude), floor(longitude)]::INTEGER[] ORDER BY polled_at, state_id) AS destination,
        (max(micros) - min(micros)) / 1e6 AS seconds
    FROM legs
    GROUP BY icao24, leg_number
    HAVING first(on_ground ORDER BY polled_at, state_id) AND last(on_ground ORDER BY polled_at, state_id)
        AND origin <> destination
)
