SELECT id AS order_item_id, * EXCLUDE (id), timezone('UTC', created_at)::DATE AS created_date
FROM order_items
