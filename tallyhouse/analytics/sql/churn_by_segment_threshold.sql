SELECT user_id, customer_segment, days_since_last_order, subscriber_status,
       days::BIGINT AS churn_days, target::BIGINT AS ltv_target_usd,
       if(total_orders = 0, 'never_ordered', if(days_since_last_order > days, 'churned', 'active'))
           AS segment_status,
       segment_status <> subscriber_status AS status_changed,
       lifetime_revenue >= target AS meets_ltv_target
FROM dim_users
JOIN (VALUES ('high_value', 120, 500), ('standard', 90, 150), ('low_value', 60, 50))
    limits(customer_segment, days, target) USING (customer_segment)
