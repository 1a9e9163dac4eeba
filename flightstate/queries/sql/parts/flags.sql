icao24, callsign, origin_country, longitude, latitude, baro_altitude AS altitude, velocity, vertical_rate,
{{inside}} AS in_vietnam,
vertical_rate < 0 AS is_descending,
if(is_descending, -vertical_rate, 0) AS descent_rate,
is_descending AND descent_rate > 5 AND baro_altitude > 500 AND in_vietnam AS descent_alert
