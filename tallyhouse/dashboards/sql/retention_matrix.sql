SELECT cohort, max(cohort_size) FILTER (period_number = 0) AS cohort_size,
       max(retention_pct) FILTER (period_number = 0) AS m0,
       max(retention_pct) FILTER (period_number = 1) AS m1,
       max(retention_pct) FILTER (period_number = 2) AS m2,
       max(retention_pct) FILTER (period_number = 3) AS m3,
       max(retention_pct) FILTER (period_number = 4) AS m4,
       max(retention_pct) FILTER (period_number = 5) AS m5,
       max(retention_pct) FILTER (period_number = 6) AS m6,
       max(retention_pct) FILTER (period_number = 7) AS m7,
       max(retention_pct) FILTER (period_number = 8) AS m8,
       max(retention_pct) FILTER (period_number = 9) AS m9,
       max(retention_pct) FILTER (period_number = 10) AS m10,
       max(retention_pct) FILTER (period_number = 11) AS m11,
       max(retention_pct) FILTER (period_number = 12) AS m12
FROM retention_rollup GROUP BY ALL
