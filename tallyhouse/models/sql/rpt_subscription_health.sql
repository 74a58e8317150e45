SELECT revenue_month, total_mrr, 12 * total_mrr AS arr, new_mrr, expansion_mrr, contraction_mrr,
       churned_mrr, retained_mrr, total_mrr - coalesce(mrr_before, 0) AS net_new_mrr,
       active_subscribers, new_subscribers, churned_subscribers,
       active_subscribers - coalesce(active_before, 0) AS net_subscriber_change,
       subscriber_churn_rate, revenue_churn_rate, net_revenue_retention_rate,
       total_mrr / nullif(active_subscribers, 0) AS arpu,
       coalesce(visits, 0) AS total_sessions, coalesce(people, 0) AS unique_visitors,
       coalesce(sales, 0) AS converting_sessions,
       coalesce(sales / nullif(visits, 0), 0) AS session_conversion_rate,
       net_new_mrr / nullif(mrr_before, 0) AS mrr_growth_rate
FROM mrr_totals
LEFT JOIN (
    SELECT date_trunc('month', session_date)::DATE AS revenue_month,
           count(DISTINCT session_id) AS visits, count(DISTINCT user_id) AS people,
           count(*) FILTER (converted) AS sales
    FROM fct_user_sessions GROUP BY ALL
) USING (revenue_month)
WHERE is_overall
