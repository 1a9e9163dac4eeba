coalesce(vertical_rate < -5 AND baro_altitude > 500 AND {{inside}}, false)
