WITH {{reports}},
boxed AS (
    SELECT *, count(DISTINCT icao24) OVER (PARTITION BY box_id, polled_at) AS present
    FROM positions
    JOIN airspace_boxes ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
)
SELECT box_id, polled_at::DATE AS analysis_date, box_name, count(*) AS positions, count(DISTINCT icao24) AS aircraft,
    max(present) AS peak_aircraft, first(polled_at ORDER BY present DESC, polled_at) AS peak_at
FROM boxed
GROUP BY 1, 2, 3
