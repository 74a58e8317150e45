SELECT order_item_id, line.user_id, line.product_id, line.created_at, sale_price,
       p.valid_from AS product_valid_from, p.category, p.retail_price, p.cost,
       p.retail_price - sale_price AS discount,
       u.valid_from AS user_valid_from, country, city, acquisition_channel
FROM fct_order_items line
LEFT JOIN snap_products p ON p.product_id = line.product_id
    AND line.created_at >= p.valid_from AND line.created_at < coalesce(p.valid_to, 'infinity')
LEFT JOIN snap_users u ON u.user_id = line.user_id
    AND line.created_at >= u.valid_from AND line.created_at < coalesce(u.valid_to, 'infinity')
