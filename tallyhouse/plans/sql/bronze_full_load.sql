WITH loaded(model, row_date, id, created_at) AS (
    SELECT 'brz_orders', created_date, order_id, created_at FROM brz_orders
    UNION ALL
    SELECT 'brz_order_items', created_date, order_item_id, created_at FROM brz_order_items
    UNION ALL
    SELECT 'brz_inventory_items', created_date, inventory_item_id, created_at
    FROM brz_inventory_items
    UNION ALL
    SELECT 'brz_events', event_date, event_id, created_at FROM brz_events
    UNION ALL
    SELECT 'brz_users', NULL, id, created_at FROM shop_users
    UNION ALL
    SELECT 'brz_products', NULL, id, NULL FROM products
    UNION ALL
    SELECT 'brz_distribution_centers', NULL, id, NULL FROM distribution_centers
)
SELECT model, row_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM loaded GROUP BY ALL
