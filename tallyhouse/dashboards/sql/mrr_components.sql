SELECT revenue_month,
       sum(new_mrr::DECIMAL(38, 6))::DOUBLE AS new_mrr,
       sum(expansion_mrr::DECIMAL(38, 6))::DOUBLE AS expansion_mrr,
       sum(retained_mrr::DECIMAL(38, 6))::DOUBLE AS retained_mrr,
       sum(contraction_mrr::DECIMAL(38, 6))::DOUBLE AS contraction_mrr,
       sum(churned_mrr::DECIMAL(38, 6))::DOUBLE AS churned_mrr,
       sum(monthly_revenue::DECIMAL(38, 6))::DOUBLE AS total_mrr,
       sum((monthly_revenue - retained_mrr)::DECIMAL(38, 6))::DOUBLE AS moved_mrr,
       sum(mrr_delta::DECIMAL(38, 6))::DOUBLE AS net_new_mrr
FROM rpt_mrr GROUP BY ALL
