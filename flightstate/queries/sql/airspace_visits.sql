WITH {{reports}},
sides AS (SELECT *, {{inside}} AS inside FROM positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
steps AS (
    SELECT *, if(micros - lag(micros) OVER track <= 1800e6, lag(inside) OVER track, NULL) AS was_inside,
        if(lead(micros) OVER track - micros <= 1800e6, lead(inside) OVER track, NULL) AS stays_inside
    FROM sides
    {{track}}
),
visits AS (SELECT *, sum((was_inside IS NOT TRUE)::INTEGER) OVER track AS visit FROM steps WHERE inside {{track}})
SELECT first(state_id ORDER BY polled_at, state_id) AS first_state_id, icao24, min(polled_at) AS entered_at,
    max(polled_at) AS last_inside_at, (max(micros) - min(micros)) / 1e6 AS dwell_seconds, count(*) AS reports,
    bool_or(on_ground IS TRUE) AS touched_ground, bool_or(was_inside IS FALSE) AS entry_seen,
    bool_or(stays_inside IS FALSE) AS exit_seen
FROM visits
GROUP BY icao24, visit
