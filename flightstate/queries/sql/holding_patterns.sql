WITH airborne AS (
    SELECT * REPLACE (polled_at AT TIME ZONE 'UTC' AS polled_at), epoch_us(polled_at) AS micros, {{flight_sign}} AS sign
    FROM (SELECT *, 'history' AS origin FROM flight_states UNION ALL SELECT *, 'arrivals' FROM approach_states)
    WHERE icao24 IS NOT NULL AND {{on_globe}} AND NOT on_ground AND true_track BETWEEN 0 AND 360
),
steps AS (
    SELECT *, lag(micros) OVER flight AS since, (micros - since) / 1e6 AS seconds,
        (true_track - lag(true_track) OVER flight + 180) % 360 AS shifted,
        if(shifted < 0, shifted + 360, shifted) - 180 AS change,
        lag(latitude) OVER flight AS other_latitude, lag(longitude) OVER flight AS other_longitude,
        max(if(vertical_rate > 2 AND baro_altitude < 1000, micros, NULL))
            OVER (flight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS climbed_micros
    FROM airborne
    WINDOW flight AS (PARTITION BY origin, icao24, sign ORDER BY polled_at, state_id)
),
changes AS (
    SELECT *, seconds <= 60 AND abs(change) >= seconds / 2 AS is_seen, if(change > 0, 1, -1) AS side,
        if(is_seen, struct_pack(micros := micros, since := since, side := side), NULL) AS seen
    FROM steps
    WHERE seconds > 0 AND (is_seen OR seconds <= 300 AND abs(change) >= 7.5) AND {{metres}} <= 5000 + 400 * seconds
),
around AS (
    SELECT *, max(seen) OVER (PARTITION BY origin, icao24, sign ORDER BY micros) AS earlier,
        min(seen) OVER (PARTITION BY origin, icao24, sign ORDER BY micros DESC) AS later
    FROM changes
),
counted AS (
    SELECT *, if(since - earlier.micros <= 300e6, earlier.side, 0) AS side_before,
        if(later.micros - micros <= 300e6, later.side, 0) AS side_after,
        earlier.micros = since AND later.since = micros AND side_before = side_after AS turns_through,
        CASE
            WHEN is_seen OR side IN (side_before, side_after) THEN change
            WHEN -side IN (side_before, side_after) AND 360 - abs(change) <= 4 * seconds
                AND (abs(change) >= 165 OR turns_through) THEN change - 360 * side
        END AS turn
    FROM around
),
turning AS (
    SELECT *, if(is_seen, micros, since) - lag(micros) OVER flight > 300e6
        OR (turn > 0) <> (lag(turn) OVER flight > 0) AS starts
    FROM counted
    WHERE turn IS NOT NULL
    WINDOW flight AS (PARTITION BY origin, icao24, sign ORDER BY micros)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY origin, icao24, sign ORDER BY micros) AS hold FROM turning
)
SELECT icao24, sign AS callsign, min(polled_at) AS started_at, max(polled_at) AS ended_at,
    first(latitude ORDER BY micros) AS latitude, first(longitude ORDER BY micros) AS longitude,
    first(baro_altitude ORDER BY micros) AS altitude, if(sum(turn) > 0, 'right', 'left') AS direction,
    round(abs(sum(turn)), 6) AS turned_degrees,
    first(if(micros - climbed_micros <= 300e6, 'circuit', 'hold') ORDER BY micros) AS kind
FROM numbered
GROUP BY origin, icao24, sign, hold
HAVING turned_degrees >= 345
