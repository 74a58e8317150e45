SELECT cohort_month, count(*) AS customers, avg(observed_ltv) AS avg_ltv FROM buyers GROUP BY ALL
