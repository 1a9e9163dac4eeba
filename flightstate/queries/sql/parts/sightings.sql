{{reports}},
sightings AS (
    SELECT *, translate(
        regexp_replace(callsign, {{outer_space}}, '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS sign
    FROM positions
    WHERE sign <> ''
)
