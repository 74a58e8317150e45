SELECT product_id, product_name, category, brand, department, count(*) AS total_units_sold,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS unique_buyers,
       sum(sale_price::DECIMAL(38, 6))::DOUBLE AS total_revenue, avg(sale_price) AS avg_sale_price,
       sum(gross_margin::DECIMAL(38, 6))::DOUBLE AS total_gross_margin,
       avg(gross_margin_pct) AS avg_gross_margin_pct,
       count(*) FILTER (is_returned) AS total_returns, avg(is_returned::INT) AS return_rate,
       min(created_at) AS first_sold_at, max(created_at) AS last_sold_at,
       rank() OVER (shelf ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank_in_category,
       rank() OVER (shelf ORDER BY total_units_sold DESC) AS units_rank_in_category,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS overall_revenue_rank
FROM fct_order_items
WHERE status = 'complete'
GROUP BY product_id, product_name, category, brand, department
WINDOW shelf AS (PARTITION BY category)
