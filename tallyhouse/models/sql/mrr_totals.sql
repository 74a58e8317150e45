-- Per month and segment, and per month alone, each with its previous row and the three rates.
WITH totals AS (
    SELECT revenue_month, customer_segment, grouping(customer_segment) = 1 AS is_overall,
           count(*) FILTER (orders_in_month > 0) AS active_subscribers,
           count(*) FILTER (mrr_movement_type = 'new') AS new_subscribers,
           count(*) FILTER (orders_in_month = 0) AS churned_subscribers,
           sum(new_mrr::DECIMAL(38, 6))::DOUBLE AS new_mrr,
           sum(expansion_mrr::DECIMAL(38, 6))::DOUBLE AS expansion_mrr,
           sum(contraction_mrr::DECIMAL(38, 6))::DOUBLE AS contraction_mrr,
           sum(churned_mrr::DECIMAL(38, 6))::DOUBLE AS churned_mrr,
           sum(retained_mrr::DECIMAL(38, 6))::DOUBLE AS retained_mrr,
           sum(monthly_revenue::DECIMAL(38, 6))::DOUBLE AS total_mrr
    FROM rpt_mrr GROUP BY revenue_month, ROLLUP (customer_segment)
)
SELECT *, lag(active_subscribers) OVER earlier AS active_before,
       lag(total_mrr) OVER earlier AS mrr_before,
       churned_subscribers / nullif(active_before, 0) AS subscriber_churn_rate,
       abs(churned_mrr) / nullif(mrr_before, 0) AS revenue_churn_rate,
       (retained_mrr + expansion_mrr) / nullif(mrr_before, 0) AS net_revenue_retention_rate
FROM totals
WINDOW earlier AS (PARTITION BY is_overall, customer_segment ORDER BY revenue_month)
