SELECT order_id, user_id, num_of_item, created_at, shipped_at, delivered_at, returned_at,
       created_date, status,
       (status = 'complete') IS TRUE AS is_completed,
       (status IN ('returned', 'cancelled')) IS TRUE AS is_refunded,
       (epoch_us(shipped_at) - epoch_us(created_at)) // 3600000000 AS hours_to_ship,
       (epoch_us(delivered_at) - epoch_us(shipped_at)) // 3600000000 AS hours_to_deliver,
       date_trunc('month', created_date)::DATE AS order_month
FROM (
    SELECT * REPLACE (lower(regexp_replace(status, padding, '', 'g')) AS status)
    FROM brz_orders JOIN run_constants ON true
)
