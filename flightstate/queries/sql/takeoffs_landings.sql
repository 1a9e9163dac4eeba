WITH {{reports}}
SELECT state_id, icao24, if(on_ground, 'landing', 'takeoff') AS movement, polled_at, latitude, longitude,
    if(on_ground, lag(velocity) OVER track, velocity) AS airborne_velocity
FROM positions
WHERE on_ground IS NOT NULL
{{track}}
QUALIFY on_ground <> lag(on_ground) OVER track AND micros - lag(micros) OVER track <= 120e6
