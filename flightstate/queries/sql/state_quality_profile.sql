WITH {{reports}},
checked AS (
    SELECT polled_at, unnest([
        {field: 'icao24', missing: icao24 IS NULL, valid: regexp_full_match(icao24, '[0-9a-f]{6}')},
        {field: 'callsign', missing: callsign IS NULL, valid: regexp_matches(callsign, '[^ ]')},
        {field: 'origin_country', missing: origin_country IS NULL, valid: regexp_matches(origin_country, '[^ ]')},
        {field: 'time_position', missing: time_position IS NULL, valid: true},
        {field: 'last_contact', missing: last_contact IS NULL, valid: true},
        {field: 'longitude', missing: longitude IS NULL, valid: abs(longitude) <= 180},
        {field: 'latitude', missing: latitude IS NULL, valid: abs(latitude) <= 90},
        {field: 'baro_altitude', missing: baro_altitude IS NULL, valid: true},
        {field: 'on_ground', missing: on_ground IS NULL, valid: true},
        {field: 'velocity', missing: velocity IS NULL, valid: velocity >= 0},
        {field: 'true_track', missing: true_track IS NULL, valid: true_track BETWEEN 0 AND 360},
        {field: 'vertical_rate', missing: vertical_rate IS NULL, valid: true},
        {field: 'sensors', missing: sensors IS NULL, valid: true},
        {field: 'geo_altitude', missing: geo_altitude IS NULL, valid: true},
        {field: 'squawk', missing: squawk IS NULL, valid: regexp_full_match(squawk, '[0-7]{4}')},
        {field: 'spi', missing: spi IS NULL, valid: true},
        {field: 'position_source', missing: position_source IS NULL, valid: position_source IN (0, 1, 2, 3)}
    ], recursive := true)
    FROM reports
)
SELECT polled_at::DATE AS analysis_date, field, count(*) AS reports, count(*) FILTER (missing) AS null_count,
    count(*) FILTER (NOT valid) AS invalid_count, (count(*) - null_count - invalid_count) / count(*) AS good_share
FROM checked
GROUP BY 1, 2
