SELECT revenue_month, coalesce(sum(was), 0)::DOUBLE AS opening_mrr,
       coalesce(sum(revenue) FILTER (revenue_month = first_month), 0)::DOUBLE AS new_mrr,
       coalesce(sum(revenue) FILTER (revenue_month > first_month AND was IS NULL), 0)::DOUBLE
           AS reactivation_mrr,
       coalesce(sum(revenue - was) FILTER (revenue > was), 0)::DOUBLE AS expansion_mrr,
       coalesce(sum(revenue - was) FILTER (revenue < was), 0)::DOUBLE AS contraction_mrr,
       coalesce(sum(-was) FILTER (revenue IS NULL), 0)::DOUBLE AS churned_mrr,
       coalesce(sum(revenue), 0)::DOUBLE AS closing_mrr,
       (opening_mrr + expansion_mrr + contraction_mrr + churned_mrr) / nullif(opening_mrr, 0)
           AS net_revenue_retention
FROM (
    SELECT *, lag(revenue) OVER (PARTITION BY user_id ORDER BY revenue_month) AS was
    FROM user_months
)
GROUP BY revenue_month
