SELECT id AS product_id, name AS product_name, * EXCLUDE (id, name) FROM products
