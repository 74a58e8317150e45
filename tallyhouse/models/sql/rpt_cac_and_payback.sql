SELECT first_order_month AS cohort_month, acquisition_channel, customer_segment,
       count(*) AS new_subscribers, avg(avg_order_value) AS avg_first_order_value,
       avg(predicted_12m_ltv) AS avg_predicted_12m_ltv, avg(observed_ltv) AS avg_observed_ltv,
       avg(avg_monthly_revenue) AS avg_monthly_revenue_per_user,
       avg(tenure_months) AS avg_tenure_months,
       avg(COLUMNS('rfm_(.*)_score')) AS "avg_rfm_\1",
       avg_predicted_12m_ltv / nullif(avg_first_order_value, 0) AS ltv_to_first_order_ratio,
       avg_first_order_value / nullif(avg_monthly_revenue_per_user, 0) AS estimated_payback_months,
       avg(0.30 * rfm_recency_score + 0.35 * (rfm_frequency_score + rfm_monetary_score))
           AS rfm_composite_score
FROM rpt_customer_ltv
WHERE total_orders > 0
GROUP BY first_order_month, acquisition_channel, customer_segment
