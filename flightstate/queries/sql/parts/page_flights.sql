-- Enough HTML for the stored pages: tables nested in a flight's row only follow its seventh cell.
table_rows AS (
    SELECT poll_id, fetched_at, unnest(found) AS markup, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g') AS visible,
            regexp_extract_all(visible, '(?is)<tr.*?</tr>') AS found
        FROM scraped_pages
    )
),
row_cells AS (
    SELECT *, [
        regexp_replace(
            regexp_replace(cell, '<[^>]*>', '', 'g')
                .replace('&deg;', '°').replace('&#176;', '°').replace('&#x27;', '''')
                .replace('&nbsp;', chr(160)).replace('&amp;', '&'),
            {{outer_space}}, '', 'g'
        )
        FOR cell IN regexp_extract_all(markup, '(?is)<td[^>]*>(.*?)</td>', 1)
    ] AS cells
    FROM table_rows
),
page_flights AS (
    SELECT poll_id, place, cells[1] AS icao24, nullif(cells[2], '') AS callsign, cells[3] AS origin_country,
        epoch_us(fetched_at) // 1000000 AS time_position,
        TRY_CAST(regexp_extract(cells[5], '-?\d+\.\d+') AS DOUBLE) AS longitude,
        TRY_CAST(regexp_extract(cells[6], '-?\d+\.\d+') AS DOUBLE) AS latitude,
        coalesce(TRY_CAST(regexp_extract(cells[7], '\d+') AS DOUBLE), 0) AS altitude
    FROM row_cells
    WHERE len(cells) >= 7 AND icao24 <> '' AND longitude <> 0 AND latitude <> 0
)
