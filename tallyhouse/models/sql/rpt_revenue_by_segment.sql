SELECT billing_month, o.customer_segment, acquisition_channel, age_band, country, category,
       department, count(*) FILTER (o.is_subscriber) AS subscriber_orders,
       count(*) FILTER (NOT o.is_subscriber) AS non_subscriber_orders,
       count(DISTINCT user_id) AS unique_buyers, count(DISTINCT order_id) AS total_orders,
       sum(order_revenue::DECIMAL(38, 6))::DOUBLE AS total_revenue,
       sum(order_gross_margin::DECIMAL(38, 6))::DOUBLE AS total_gross_margin,
       total_gross_margin / nullif(total_revenue, 0) AS gross_margin_pct,
       sum(if(o.is_subscriber, order_revenue, 0)::DECIMAL(38, 6))::DOUBLE
           / nullif(total_revenue, 0) AS subscriber_revenue_share
FROM fct_orders o
LEFT JOIN dim_users USING (user_id)
LEFT JOIN (
    SELECT DISTINCT order_id, category, department FROM fct_order_items WHERE status = 'complete'
) USING (order_id)
WHERE is_completed
GROUP BY billing_month, o.customer_segment, acquisition_channel, age_band, country, category,
         department
