WITH {{dashboard}}
SELECT state_id, latitude, longitude, if({{is_alert}}, 'red', 'blue') AS color,
    coalesce(callsign, 'N/A') || ' - Alt: ' || round_even(coalesce(baro_altitude, 0), 0)::BIGINT || 'm' AS label
FROM latest
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
