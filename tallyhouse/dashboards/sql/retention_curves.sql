SELECT coalesce(customer_segment, 'All') AS segment_choice,
       strftime(cohort_month, '%Y-%m') AS cohort, period_number,
       100 * avg(retention_rate) AS retention_pct, sum(cohort_size)::BIGINT AS cohort_size,
       sum(active_users)::BIGINT AS active_users
FROM rpt_cohort_retention
WHERE period_number <= 12
GROUP BY cohort_month, period_number, ROLLUP (customer_segment)
QUALIFY dense_rank() OVER (PARTITION BY customer_segment ORDER BY cohort_month DESC) <= 12
