SELECT callsign AS raw_callsign, regexp_replace(nullif(callsign, ''), {{outer_space}}, '', 'g') AS cleaned,
    nullif(cleaned, '') AS cleaned_or_null, count(*) AS reports
FROM flight_states
GROUP BY callsign
