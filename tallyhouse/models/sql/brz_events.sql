SELECT id AS event_id, * EXCLUDE (id), timezone('UTC', created_at)::DATE AS event_date
FROM web_events
