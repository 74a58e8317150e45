SELECT user_id, user_sk, cohort_month, customer_segment, acquisition_channel, is_subscriber,
       subscriber_status, registered_at, total_orders, completed_orders, first_order_at,
       last_order_at, first_order_month, last_order_month, days_since_last_order,
       lifetime_revenue AS observed_ltv, lifetime_gross_margin AS observed_ltv_gross_margin,
       avg_order_item_price,
       date_diff('month', first_order_month, last_order_month) AS tenure_months,
       observed_ltv / nullif(completed_orders, 0) AS avg_order_value,
       completed_orders / if(tenure_months = 0, 1, tenure_months) AS orders_per_month,
       avg_order_value * orders_per_month * 12 AS predicted_12m_ltv,
       coalesce(len(months), 0) AS active_revenue_months,
       coalesce(list_avg(months), 0) AS avg_monthly_revenue,
       coalesce(list_max(months), 0) AS peak_monthly_revenue,
       1 + len([x FOR x IN [30, 60, 90, 180] IF days_since_last_order <= x]) AS rfm_recency_score,
       1 + len([x FOR x IN [10, 6, 4, 2] IF completed_orders >= x]) AS rfm_frequency_score,
       1 + len([x FOR x IN [1000, 500, 250, 100] IF lifetime_revenue >= x]) AS rfm_monetary_score,
       coalesce(mean_gap, 0) AS avg_days_between_orders
FROM dim_users
LEFT JOIN (
    SELECT user_id, list(monthly_revenue) AS months
    FROM rpt_mrr WHERE mrr_movement_type <> 'churned' GROUP BY ALL
) USING (user_id)
LEFT JOIN (
    SELECT user_id, avg(gap) AS mean_gap
    FROM (
        SELECT user_id,
               order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS gap
        FROM fct_orders WHERE is_completed
    )
    GROUP BY ALL
) USING (user_id)
