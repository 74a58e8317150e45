SELECT DISTINCT ON (order_item_id)
       md5(order_item_id::VARCHAR) AS order_item_sk, order_item_id, order_id, user_id, user_sk,
       product_id, product_sk, product_name, category, brand, department, status, is_returned,
       sale_price, retail_price, unit_cost, gross_margin, gross_margin_pct, created_at,
       created_date AS order_date, customer_segment, cohort_month
FROM slv_order_items
LEFT JOIN dim_users USING (user_id)
LEFT JOIN (SELECT product_id, product_sk FROM dim_products) USING (product_id)
ORDER BY created_at DESC, arrived_at DESC
