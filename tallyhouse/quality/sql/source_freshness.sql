SELECT table_name, newest_at,
       (epoch_us(TIMESTAMPTZ '2025-07-03 06:00:00+00') - epoch_us(newest_at)) / 3.6e9 AS age_hours,
       warn::BIGINT AS warn_after_hours, fail::BIGINT AS error_after_hours,
       CASE WHEN age_hours IS NULL OR age_hours > fail THEN 'error'
            WHEN age_hours > warn THEN 'warn' ELSE 'pass' END AS status
FROM (VALUES
    ('web_events', (SELECT max(created_at) FROM web_events), 6, 24),
    ('shop_orders', (SELECT max(created_at) FROM shop_orders), 24, 72),
    ('order_items', (SELECT max(created_at) FROM order_items), 24, 72),
    ('shop_users', (SELECT max(created_at) FROM shop_users), 48, 168),
    ('inventory_items', (SELECT max(created_at) FROM inventory_items), 48, 168)
) sources(table_name, newest_at, warn, fail)
