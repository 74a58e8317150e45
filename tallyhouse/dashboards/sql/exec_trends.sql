SELECT revenue_month, total_mrr, arr, new_mrr, expansion_mrr, retained_mrr, contraction_mrr,
       churned_mrr, total_sessions, converting_sessions, 100 * mrr_growth_rate AS growth_pct,
       100 * net_revenue_retention_rate AS nrr_pct,
       100 * subscriber_churn_rate AS subscriber_churn_pct,
       100 * revenue_churn_rate AS revenue_churn_pct,
       100 * session_conversion_rate AS conversion_pct
FROM rpt_subscription_health
