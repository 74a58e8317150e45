WITH months AS (
    SELECT cohort_month, coalesce(sum(COLUMNS('_subscribers$')), 0)::BIGINT AS "\0",
           sum(new_subscribers - churned_subscribers)::BIGINT AS net_subscriber_change,
           sum(COLUMNS('_mrr$')::DECIMAL(38, 6))::DOUBLE AS "\0"
    FROM rpt_churn GROUP BY cohort_month
)
SELECT *, churned_subscribers / nullif(prior_active_subscribers, 0) AS subscriber_churn_rate,
       abs(churned_mrr) / nullif(total_mrr, 0) AS revenue_churn_rate,
       (retained_mrr + expansion_mrr) / nullif(total_mrr, 0) AS net_revenue_retention_rate,
       row_number() OVER (ORDER BY cohort_month DESC) AS recency
FROM months
