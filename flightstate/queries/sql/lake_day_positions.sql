WITH {{lake}}
SELECT object_path, state_index, "timestamp", icao24, callsign, origin_country, longitude, latitude,
    baro_altitude AS altitude
FROM lake
WHERE icao24 IS NOT NULL AND folder_date = (SELECT max(folder_date) - 1 FROM objects WHERE is_poll_file)
