WITH active AS (
    SELECT billing_month AS revenue_month, user_id, customer_segment, cohort_month,
           sum(order_revenue::DECIMAL(38, 6)) AS now, count(*) AS orders
    FROM fct_orders WHERE is_completed GROUP BY ALL
), compared AS (
    SELECT *, lag(now) OVER (PARTITION BY user_id ORDER BY revenue_month, customer_segment) AS was,
           coalesce(['contraction', 'retained', 'expansion'][sign(now - was) + 2], 'new') AS kind
    FROM active
    UNION ALL
    SELECT (a.revenue_month + INTERVAL 1 MONTH)::DATE, user_id, customer_segment, cohort_month,
           0, 0, now, 'churned'
    FROM active a
    ANTI JOIN active b
        ON b.user_id = a.user_id AND b.revenue_month = a.revenue_month + INTERVAL 1 MONTH
)
SELECT revenue_month, user_id, customer_segment, cohort_month, now::DOUBLE AS monthly_revenue,
       orders AS orders_in_month, was::DOUBLE AS prior_month_revenue, kind AS mrr_movement_type,
       (now - coalesce(was, 0))::DOUBLE AS mrr_delta,
       if(kind = 'new', monthly_revenue, 0) AS new_mrr,
       if(kind = 'expansion', mrr_delta, 0) AS expansion_mrr,
       if(kind = 'contraction', mrr_delta, 0) AS contraction_mrr,
       if(kind = 'churned', mrr_delta, 0) AS churned_mrr,
       if(kind = 'retained', monthly_revenue, 0) AS retained_mrr
FROM compared
