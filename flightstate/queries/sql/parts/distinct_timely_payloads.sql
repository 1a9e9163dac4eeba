-- The deduplicated topic without its message ids, of which any copy's will do.
WITH {{messages}}
SELECT DISTINCT ON (payload) "timestamp", icao24, callsign, longitude, latitude, baro_altitude
FROM messages
WHERE epoch_us(appended_at) - epoch_us("timestamp") BETWEEN 0 AND 600e6
