SELECT cohort_month, subscriber_churn_rate, revenue_churn_rate, net_revenue_retention_rate,
       net_subscriber_change
FROM churn_totals ORDER BY cohort_month DESC LIMIT 1
