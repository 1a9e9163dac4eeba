-- The feed fields of the JSON value `state`, by position or by name.
coalesce(state ->> '$[0]', state ->> '$.icao24') AS icao24,
coalesce(state ->> '$[1]', state ->> '$.callsign') AS callsign,
coalesce(state ->> '$[2]', state ->> '$.origin_country') AS origin_country,
TRY_CAST(coalesce(state ->> '$[3]', state ->> '$.time_position') AS BIGINT) AS time_position,
TRY_CAST(coalesce(state ->> '$[4]', state ->> '$.last_contact') AS BIGINT) AS last_contact,
TRY_CAST(coalesce(state ->> '$[5]', state ->> '$.longitude') AS DOUBLE) AS longitude,
TRY_CAST(coalesce(state ->> '$[6]', state ->> '$.latitude') AS DOUBLE) AS latitude,
TRY_CAST(coalesce(state ->> '$[7]', state ->> '$.baro_altitude') AS DOUBLE) AS baro_altitude,
TRY_CAST(coalesce(state ->> '$[8]', state ->> '$.on_ground') AS BOOLEAN) AS on_ground,
TRY_CAST(coalesce(state ->> '$[9]', state ->> '$.velocity') AS DOUBLE) AS velocity,
TRY_CAST(coalesce(state ->> '$[10]', state ->> '$.true_track') AS DOUBLE) AS true_track,
TRY_CAST(coalesce(state ->> '$[11]', state ->> '$.vertical_rate') AS DOUBLE) AS vertical_rate,
TRY_CAST(coalesce(state ->> '$[12]', state ->> '$.sensors') AS INTEGER[]) AS sensors,
TRY_CAST(coalesce(state ->> '$[13]', state ->> '$.geo_altitude') AS DOUBLE) AS geo_altitude,
coalesce(state ->> '$[14]', state ->> '$.squawk') AS squawk,
TRY_CAST(coalesce(state ->> '$[15]', state ->> '$.spi') AS BOOLEAN) AS spi,
TRY_CAST(coalesce(state ->> '$[16]', state ->> '$.position_source') AS INTEGER) AS position_source
