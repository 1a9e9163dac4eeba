reports AS (
    SELECT * REPLACE (polled_at AT TIME ZONE 'UTC' AS polled_at, received_at AT TIME ZONE 'UTC' AS received_at),
        epoch_us(polled_at) AS micros,
        (epoch_us(received_at) - epoch_us(polled_at)) / 1e6 AS latency,
        nullif(upper(regexp_extract(callsign, '^ *([A-Za-z]{3})', 1)), '') AS airline
    FROM flight_states
),
positions AS (SELECT * FROM reports WHERE icao24 IS NOT NULL),
located AS (SELECT * FROM positions WHERE {{on_globe}}),
timely AS (SELECT * FROM positions WHERE latency BETWEEN 0 AND 600)
