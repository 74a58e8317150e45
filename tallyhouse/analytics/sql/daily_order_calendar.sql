SELECT calendar_days.*, count(order_id) AS total_orders,
       count(*) FILTER (is_completed) AS completed_orders,
       coalesce(sum(order_revenue::DECIMAL(38, 6)) FILTER (is_completed), 0)::DOUBLE
           AS completed_revenue
FROM calendar_days LEFT JOIN fct_orders ON order_date = date_id
WHERE date_id >= (SELECT least(min(order_date), DATE '2018-01-01') FROM fct_orders)
  AND date_id <= (SELECT greatest(max(order_date), DATE '2030-12-30') FROM fct_orders)
GROUP BY ALL
