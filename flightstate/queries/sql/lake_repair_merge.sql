WITH {{lake}}, {{messages}},
records AS (
    SELECT *, 'lake' AS layer FROM lake WHERE is_state
    UNION ALL BY NAME
    SELECT *, 'topic' AS layer FROM messages
)
SELECT icao24, last_contact, if(count(DISTINCT layer) OVER signal = 2, 'both', layer) AS found_in,
    longitude, latitude, baro_altitude
FROM records
WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
WINDOW signal AS (PARTITION BY icao24, last_contact)
QUALIFY row_number() OVER (signal ORDER BY layer, object_path, state_index, message_id) = 1
