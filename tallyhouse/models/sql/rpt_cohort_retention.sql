SELECT u.cohort_month, u.customer_segment, cohort_size,
       date_diff('month', u.cohort_month, billing_month) AS period_number,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_size AS retention_rate, billing_month AS activity_month
FROM (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, customer_segment) AS cohort_size
    FROM dim_users
) u
JOIN fct_orders USING (user_id)
WHERE is_completed AND billing_month >= u.cohort_month
GROUP BY u.cohort_month, u.customer_segment, cohort_size, billing_month
