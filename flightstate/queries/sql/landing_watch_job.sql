WITH {{messages}},
accepted AS (
    SELECT *
    FROM messages
    WHERE icao24 IS NOT NULL AND "timestamp" IS NOT NULL AND {{inside}}
    QUALIFY coalesce("timestamp" > max("timestamp") OVER (
        PARTITION BY icao24 ORDER BY appended_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT message_id, icao24, "timestamp", baro_altitude AS altitude,
    baro_altitude - lag(baro_altitude) OVER track AS delta_altitude,
    delta_altitude / ((epoch_us("timestamp") - epoch_us(lag("timestamp") OVER track)) / 1e6) AS derived_rate,
    CASE WHEN (derived_rate < -5 AND altitude > 500) IS NOT TRUE THEN NULL WHEN squawk = '7700' THEN 'emergency'
        WHEN altitude <= 3000 THEN 'landing' ELSE 'descent' END AS status
FROM accepted
WINDOW track AS (PARTITION BY icao24 ORDER BY "timestamp")
