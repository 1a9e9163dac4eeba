WITH {{reports}}
SELECT state_id, box_id, box_name, icao24, polled_at, baro_altitude AS altitude, -vertical_rate AS descent_rate
FROM reports
JOIN airspace_boxes ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
WHERE vertical_rate < coalesce(descent_threshold, -5) AND baro_altitude > coalesce(min_altitude, 500)
