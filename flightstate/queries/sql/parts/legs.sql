{{reports}},
steps AS (
    SELECT *, lag(latitude) OVER track AS other_latitude, lag(longitude) OVER track AS other_longitude,
        coalesce(micros - lag(micros) OVER track > 1800e6, true) AS starts
    FROM located
    {{track}}
),
legs AS (SELECT *, (sum(starts::INTEGER) OVER track)::INTEGER AS leg_number FROM steps {{track}})
