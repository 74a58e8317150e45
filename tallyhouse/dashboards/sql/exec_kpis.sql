WITH tiles AS (
    SELECT revenue_month,
           unnest(['total_mrr', 'arr', 'active_subscribers', 'subscriber_churn_rate',
                   'net_revenue_retention_rate', 'arpu']) AS metric,
           unnest([total_mrr, arr, active_subscribers, subscriber_churn_rate,
                   net_revenue_retention_rate, arpu]) AS current_value
    FROM rpt_subscription_health
)
SELECT *,
       lag(current_value, 1, current_value) OVER (PARTITION BY metric ORDER BY revenue_month)
           AS previous_value,
       if(metric = 'arr', NULL, 100) * (current_value - previous_value)
           / nullif(abs(previous_value), 0) AS change_pct,
       revenue_month = max(revenue_month) OVER () AS is_latest
FROM tiles
