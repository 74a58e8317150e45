SELECT DISTINCT ON (user_id, event_type)
       user_id, event_type, id AS event_id, session_id, traffic_source, uri, created_at
FROM web_events ORDER BY created_at DESC, id DESC
