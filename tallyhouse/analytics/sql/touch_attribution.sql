WITH credited AS (
    SELECT order_id, billing_month, order_revenue::DECIMAL(38, 6) AS revenue,
           first(acquisition_channel ORDER BY e.created_at, event_id) AS earliest,
           last(acquisition_channel ORDER BY e.created_at, event_id) AS latest
    FROM fct_orders o
    LEFT JOIN slv_events e ON e.user_id = o.user_id AND e.created_at <= o.created_at
    WHERE is_completed
    GROUP BY ALL
)
SELECT billing_month, acquisition_channel,
       count(*) FILTER (is_first) AS first_touch_orders,
       count(*) FILTER (NOT is_first) AS last_touch_orders,
       sum(if(is_first, revenue, 0))::DOUBLE AS first_touch_revenue,
       sum(if(is_first, 0, revenue))::DOUBLE AS last_touch_revenue
FROM (
    SELECT *, unnest([earliest, latest]) AS acquisition_channel, unnest([true, false]) AS is_first
    FROM credited
)
GROUP BY ALL
