WITH {{reports}},
flagged AS (SELECT *, {{is_alert}} AS alert FROM positions),
steps AS (
    SELECT *, coalesce(lag(alert) OVER track AND micros - lag(micros) OVER track <= 120e6, false) AS continues
    FROM flagged
    {{track}}
),
numbered AS (SELECT *, sum((NOT continues)::INTEGER) OVER track AS episode FROM steps WHERE alert {{track}})
SELECT first(state_id ORDER BY polled_at, state_id) AS first_state_id, icao24,
    min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS alerts,
    first(baro_altitude ORDER BY polled_at, state_id) - last(baro_altitude ORDER BY polled_at, state_id)
    AS altitude_lost,
    max(-vertical_rate) AS max_descent_rate
FROM numbered
GROUP BY icao24, episode
