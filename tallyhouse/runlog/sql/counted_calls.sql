SELECT DISTINCT ON (invocation_id) * FROM accepted_calls ORDER BY logged_at DESC, log_id DESC
