SELECT session_id, user_id, session_start, session_end, session_date, session_duration_sec,
       num_events, product_views, cart_adds, purchases, cancels, converted
FROM fct_user_sessions WHERE session_id IS NOT NULL
