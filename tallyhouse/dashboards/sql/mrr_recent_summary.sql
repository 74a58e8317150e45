SELECT cohort_month, total_mrr, new_mrr, churned_mrr, retained_mrr, expansion_mrr
FROM churn_totals ORDER BY cohort_month DESC LIMIT 6
