SELECT md5(order_id::VARCHAR) AS order_sk, order_id, o.user_id, user_sk, o.status, is_completed,
       is_refunded, o.created_at, o.shipped_at, o.delivered_at, o.returned_at,
       o.created_date AS order_date, order_month, num_of_item, hours_to_ship, hours_to_deliver,
       coalesce(sum(sale_price::DECIMAL(38, 6)), 0)::DOUBLE AS order_revenue,
       coalesce(sum(gross_margin::DECIMAL(38, 6)), 0)::DOUBLE AS order_gross_margin,
       count(order_item_id) AS num_line_items, count(line.returned_at) AS num_returned_items,
       is_subscriber, customer_segment, cohort_month, order_month AS billing_month
FROM slv_orders o
LEFT JOIN dim_users USING (user_id)
LEFT JOIN slv_order_items line USING (order_id)
GROUP BY ALL
