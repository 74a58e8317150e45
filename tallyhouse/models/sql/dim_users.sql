SELECT md5(user_id::VARCHAR) AS user_sk, user_id, email, first_name, last_name, city, state,
       country, acquisition_channel, age_band, cohort_month, created_at AS registered_at,
       coalesce(placed, 0) AS total_orders, coalesce(completed, 0) AS completed_orders,
       earliest AS first_order_at, latest AS last_order_at,
       date_trunc('month', timezone('UTC', earliest))::DATE AS first_order_month,
       date_trunc('month', timezone('UTC', latest))::DATE AS last_order_month,
       coalesce(today - timezone('UTC', latest)::DATE, 9999) AS days_since_last_order,
       coalesce(spent, 0) AS lifetime_revenue, coalesce(earned, 0) AS lifetime_gross_margin,
       coalesce(mean_price, 0) AS avg_order_item_price,
       total_orders >= 2 AS is_subscriber,
       if(placed IS NULL, 'never_ordered', if(days_since_last_order > 90, 'churned', 'active'))
           AS subscriber_status,
       if(spent >= 500, 'high_value', if(spent >= 150, 'standard', 'low_value'))
           AS customer_segment,
       md5(user_id || '-' || epoch_us(run_time)) AS scd_id, run_time AS updated_at,
       run_time AS valid_from, NULL::TIMESTAMPTZ AS valid_to
FROM slv_users
LEFT JOIN (
    SELECT user_id, count(*) AS placed, count(*) FILTER (is_completed) AS completed,
           min(created_at) AS earliest, max(created_at) AS latest
    FROM slv_orders GROUP BY ALL
) USING (user_id)
LEFT JOIN (
    SELECT user_id, sum(sale_price::DECIMAL(38, 6))::DOUBLE AS spent,
           sum(gross_margin::DECIMAL(38, 6))::DOUBLE AS earned, avg(sale_price) AS mean_price
    FROM slv_order_items WHERE status = 'complete' GROUP BY ALL
) USING (user_id)
JOIN run_constants ON true
