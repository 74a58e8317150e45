SELECT cohort_month, customer_segment, churned_subscribers, prior_active_subscribers,
       100 * subscriber_churn_rate AS churn_pct
FROM rpt_churn SEMI JOIN mrr_recent_summary USING (cohort_month)
