SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY revenue_month), 0) AS share
FROM (
    SELECT revenue_month,
           unnest(['new', 'expansion', 'retained', 'contraction', 'churned']) AS movement,
           abs(unnest([new_mrr, expansion_mrr, retained_mrr, contraction_mrr, churned_mrr]))
               AS amount
    FROM mrr_components SEMI JOIN mrr_net_movement USING (revenue_month)
)
