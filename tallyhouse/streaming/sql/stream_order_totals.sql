SELECT order_id, user_id, order_date, status, order_revenue, num_line_items, num_returned_items
FROM fct_orders
