SELECT *,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY period_number) / cohort_size
           AS cumulative_revenue_per_user
FROM (
    SELECT first_month AS cohort_month,
           date_diff('month', first_month, revenue_month) AS period_number,
           count(*) AS cohort_size, count(revenue) AS active_users,
           count(revenue) / count(*) AS retention_rate, coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM user_months GROUP BY ALL
)
