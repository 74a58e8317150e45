SELECT *,
       revenue / nullif(round(sum(revenue) OVER (PARTITION BY billing_month), 6), 0)
           AS revenue_share
FROM (
    SELECT billing_month, o.customer_segment, product.category, product.department,
           count(*) AS units, count(DISTINCT order_id) AS total_orders,
           coalesce(sum(sale_price::DECIMAL(38, 6)), 0)::DOUBLE AS revenue,
           coalesce(sum(gross_margin::DECIMAL(38, 6)), 0)::DOUBLE AS gross_margin
    FROM fct_order_items line
    JOIN fct_orders o USING (order_id)
    LEFT JOIN dim_products product USING (product_id)
    WHERE line.status = 'complete' AND is_completed
    GROUP BY ALL
)
