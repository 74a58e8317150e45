SELECT DISTINCT * EXCLUDE (arrived_at) FROM brz_events
WHERE timezone('UTC', arrived_at)::DATE - event_date <= 3
