SELECT 'mrr_never_negative' AS assertion, 'error' AS severity, revenue_month AS row_date, user_id,
       NULL::BIGINT AS order_id, NULL::VARCHAR AS customer_segment, monthly_revenue AS measure
FROM rpt_mrr WHERE orders_in_month > 0 AND monthly_revenue < 0
UNION ALL
SELECT 'churn_rate_between_0_and_1', 'error', cohort_month, NULL, NULL, customer_segment,
       subscriber_churn_rate
FROM rpt_churn WHERE subscriber_churn_rate NOT BETWEEN 0 AND 1
UNION ALL
SELECT 'no_future_order_dates', 'warn', order_date, user_id, order_id, NULL, NULL
FROM fct_orders JOIN run_constants ON order_date > today
