WITH {{trips}}
SELECT origin[1] AS from_lat, origin[2] AS from_lon, destination[1] AS to_lat, destination[2] AS to_lon,
    count(*) AS trips, count(DISTINCT icao24) AS aircraft, median(seconds) AS median_seconds
FROM trips
GROUP BY 1, 2, 3, 4
