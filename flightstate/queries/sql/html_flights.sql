WITH {{page_flights}}
SELECT poll_id, (row_number() OVER (PARTITION BY poll_id ORDER BY place) - 1)::INTEGER AS flight_index,
    * EXCLUDE (poll_id, place)
FROM page_flights
