SELECT cohort, count(*) AS cohort_size, coalesce(max(charted.cohort_size), 0) AS charted_size
FROM (SELECT strftime(cohort_month, '%Y-%m') AS cohort FROM dim_users)
LEFT JOIN (SELECT * FROM retention_rollup WHERE period_number = 0) charted USING (cohort)
GROUP BY cohort
