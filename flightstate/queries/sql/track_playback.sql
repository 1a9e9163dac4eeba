WITH {{reports}},
kept AS (SELECT * FROM located QUALIFY state_id = max(state_id) OVER (PARTITION BY icao24, polled_at)),
segments AS (
    SELECT *, lead(micros) OVER track - micros AS duration, lead(latitude) OVER track - latitude AS north,
        lead(longitude) OVER track - longitude AS east, lead(baro_altitude) OVER track - baro_altitude AS up
    FROM kept
    {{track}}
),
minutes AS (
    SELECT *, date_trunc('minute', polled_at) + to_minutes(unnest(range(7))) AS minute_at
    FROM segments
    WHERE duration <= 300e6 AND abs(east) <= 180
)
SELECT icao24, minute_at, latitude + north * progress AS latitude, longitude + east * progress AS longitude,
    baro_altitude + up * progress AS altitude
FROM (SELECT *, (epoch_us(minute_at) - micros) / duration AS progress FROM minutes)
WHERE progress >= 0 AND progress < 1
