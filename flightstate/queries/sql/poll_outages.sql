WITH requests AS (
    SELECT DISTINCT poll_id, collector_id, fetched_at AT TIME ZONE 'UTC' AS asked_at, http_status FROM api_polls
),
numbered AS (
    SELECT *, row_number() OVER log AS place, lead(asked_at) OVER log AS next_at
    FROM requests
    WINDOW log AS (PARTITION BY collector_id ORDER BY asked_at, poll_id)
),
failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY collector_id ORDER BY place) AS run
    FROM numbered
    WHERE http_status IS DISTINCT FROM 200
)
SELECT first(poll_id ORDER BY place) AS first_poll_id, collector_id, min(asked_at) AS started_at,
    max(asked_at) AS last_failed_at, count(*) AS failed_polls, count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status IS NULL) AS timeouts, last(next_at ORDER BY place) AS recovered_at
FROM failures
GROUP BY collector_id, run
