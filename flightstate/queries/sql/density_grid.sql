WITH {{reports}}
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
    floor(longitude * cells_per_degree)::INTEGER AS cell_x, count(*) AS positions, count(DISTINCT icao24) AS aircraft,
    max(baro_altitude) AS max_altitude, avg(velocity) AS avg_velocity
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM located)
GROUP BY 1, 2, 3
