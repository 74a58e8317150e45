SELECT DISTINCT ON (order_item_id)
       order_item_id, order_id, user_id, product_id, status, is_returned, sale_price, created_at,
       arrived_at, created_date AS order_date
FROM slv_order_items ORDER BY created_at DESC, arrived_at DESC
