WITH uses(child_table, child_column, parent_table, child_rows, filled_rows, orphans) AS (
    SELECT 'shop_orders', 'user_id', 'shop_users',
           count(*), count(value), list(value) FILTER (value NOT IN (
               SELECT id FROM shop_users))
    FROM (SELECT user_id AS value FROM shop_orders)
    UNION ALL
    SELECT 'order_items', 'user_id', 'shop_users',
           count(*), count(value), list(value) FILTER (value NOT IN (
               SELECT id FROM shop_users))
    FROM (SELECT user_id AS value FROM order_items)
    UNION ALL
    SELECT 'web_events', 'user_id', 'shop_users',
           count(*), count(value), list(value) FILTER (value NOT IN (
               SELECT id FROM shop_users))
    FROM (SELECT user_id AS value FROM web_events)
    UNION ALL
    SELECT 'order_items', 'order_id', 'shop_orders',
           count(*), count(value), list(value) FILTER (value NOT IN (
               SELECT order_id FROM shop_orders))
    FROM (SELECT order_id AS value FROM order_items)
    UNION ALL
    SELECT 'order_items', 'product_id', 'products',
           count(*), count(value), list(value) FILTER (value NOT IN (
               SELECT id FROM products))
    FROM (SELECT product_id AS value FROM order_items)
    UNION ALL
    SELECT 'inventory_items', 'product_id', 'products',
           count(*), count(value), list(value) FILTER (value NOT IN (
               SELECT id FROM products))
    FROM (SELECT product_id AS value FROM inventory_items)
    UNION ALL
    SELECT 'order_items', 'inventory_item_id', 'inventory_items',
           count(*), count(value), list(value) FILTER (value NOT IN (
               SELECT id FROM inventory_items))
    FROM (SELECT inventory_item_id AS value FROM order_items)
    UNION ALL
    SELECT 'products', 'distribution_center_id', 'distribution_centers',
           count(*), count(value), list(value) FILTER (value NOT IN (
               SELECT id FROM distribution_centers))
    FROM (SELECT distribution_center_id AS value FROM products)
    UNION ALL
    SELECT 'inventory_items', 'product_distribution_center_id', 'distribution_centers',
           count(*), count(value), list(value) FILTER (value NOT IN (
               SELECT id FROM distribution_centers))
    FROM (SELECT product_distribution_center_id AS value FROM inventory_items)
)
SELECT child_table, child_column, parent_table, child_rows, child_rows - filled_rows AS null_rows,
       coalesce(list_count(orphans), 0) AS orphan_rows,
       coalesce(len(list_distinct(orphans)), 0) AS orphan_values
FROM uses
