WITH {{sightings}},
steps AS (SELECT *, sign IS DISTINCT FROM lag(sign) OVER track AS starts FROM sightings {{track}}),
runs AS (SELECT *, (sum(starts::INTEGER) OVER track)::BIGINT AS version FROM steps {{track}})
SELECT icao24, version, sign AS callsign, min(polled_at) AS valid_from,
    lead(min(polled_at)) OVER (PARTITION BY icao24 ORDER BY version) AS valid_to, count(*) AS reports
FROM runs
GROUP BY 1, 2, 3
