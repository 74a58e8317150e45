SELECT revenue_month, unnest(range(1, 7)) AS step_number,
       unnest(['beginning', 'new', 'expansion', 'contraction', 'churned', 'net_new']) AS step_name,
       unnest([round(moved_mrr - net_new_mrr, 6), new_mrr, expansion_mrr, contraction_mrr,
               churned_mrr, net_new_mrr]) AS amount,
       revenue_month = max(revenue_month) OVER () AS is_latest
FROM mrr_net_movement
