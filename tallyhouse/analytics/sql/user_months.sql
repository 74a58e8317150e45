-- Every buyer in every month from the first to the last with a sale; revenue is null when idle.
WITH active AS (
    SELECT user_id, billing_month AS revenue_month, sum(order_revenue::DECIMAL(38, 6)) AS revenue
    FROM fct_orders WHERE is_completed GROUP BY ALL
)
SELECT *
FROM (SELECT user_id, min(revenue_month) AS first_month FROM active GROUP BY ALL)
JOIN (
    SELECT unnest(generate_series(min(revenue_month), max(revenue_month), INTERVAL 1 MONTH))::DATE
               AS revenue_month
    FROM active
) ON revenue_month >= first_month
LEFT JOIN active USING (user_id, revenue_month)
