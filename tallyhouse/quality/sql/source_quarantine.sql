WITH judged AS (
    SELECT 'shop_users' AS table_name, id AS row_id, created_at, NULL AS arrived_at,
           coalesce(regexp_replace(email, padding, '', 'g'), '') = '' AS is_missing,
           false AS is_bad, false AS is_unknown
    FROM shop_users JOIN run_constants ON true
    UNION ALL
    SELECT 'shop_orders', order_id, created_at, arrived_at, false,
           coalesce(lower(regexp_replace(status, padding, '', 'g')), '')
               NOT IN ('complete', 'cancelled', 'returned', 'shipped', 'processing'),
           user_id NOT IN (SELECT user_id FROM slv_users WHERE email IS NOT NULL)
    FROM shop_orders JOIN run_constants ON true
    UNION ALL
    SELECT 'order_items', id, created_at, arrived_at,
           order_id IS NULL OR user_id IS NULL OR product_id IS NULL OR sale_price IS NULL,
           sale_price NOT BETWEEN 0 AND 10000, false
    FROM order_items
    UNION ALL
    SELECT 'products', id, NULL, NULL,
           coalesce(regexp_replace(category, padding, '', 'g'), '') = '', false, false
    FROM products JOIN run_constants ON true
    UNION ALL
    SELECT 'inventory_items', id, created_at, arrived_at, product_id IS NULL, false, false
    FROM inventory_items
    UNION ALL
    SELECT 'web_events', id, created_at, arrived_at,
           session_id IS NULL OR coalesce(regexp_replace(event_type, padding, '', 'g'), '') = '',
           false, false
    FROM web_events JOIN run_constants ON true
    UNION ALL
    SELECT 'distribution_centers', id, NULL, NULL, name IS NULL, false, false
    FROM distribution_centers
)
SELECT table_name, row_id, outcome, count(*) AS row_count
FROM (
    SELECT *, CASE
        WHEN row_number() OVER versions > 1 THEN 'superseded'
        WHEN is_missing THEN 'missing_value'
        WHEN is_bad THEN 'bad_value'
        WHEN is_unknown THEN 'unknown_user'
        ELSE 'accepted'
    END AS outcome
    FROM judged
    WINDOW versions AS (PARTITION BY table_name, row_id ORDER BY created_at DESC, arrived_at DESC)
)
GROUP BY ALL
