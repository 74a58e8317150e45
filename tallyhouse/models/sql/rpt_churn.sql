SELECT revenue_month AS cohort_month, customer_segment, active_subscribers, new_subscribers,
       churned_subscribers, active_before AS prior_active_subscribers, total_mrr, new_mrr,
       churned_mrr, retained_mrr, expansion_mrr, contraction_mrr, subscriber_churn_rate,
       revenue_churn_rate, net_revenue_retention_rate,
       new_subscribers - churned_subscribers AS net_subscriber_change
FROM mrr_totals WHERE NOT is_overall
