SELECT md5(coalesce(session_id, '<null>') || '-' || coalesce(user_id::VARCHAR, '<null>'))
           AS session_sk,
       session_id, user_id, user_sk,
       min(created_at) AS session_start, max(created_at) AS session_end,
       min(event_date) AS session_date,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS session_duration_sec,
       count(*) AS num_events,
       first(e.acquisition_channel ORDER BY created_at, e.acquisition_channel)
           AS acquisition_channel,
       any_value(browser ORDER BY created_at, browser) AS browser,
       any_value(e.city ORDER BY created_at, e.city) AS city,
       any_value(e.state ORDER BY created_at, e.state) AS state,
       count(*) FILTER (event_type = 'product') AS product_views,
       count(*) FILTER (event_type = 'cart') AS cart_adds,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(*) FILTER (event_type = 'cancel') AS cancels,
       bool_or(event_type = 'purchase') IS TRUE AS converted,
       customer_segment, is_subscriber, cohort_month
FROM slv_events e
LEFT JOIN dim_users USING (user_id)
GROUP BY ALL
