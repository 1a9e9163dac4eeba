'feed-' || collector_id || strftime(fetched_at AT TIME ZONE 'UTC', '/%Y/%m/%d/%H/flights_%M%S.json')
