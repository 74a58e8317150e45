SELECT md5(product_id::VARCHAR) AS product_sk, product.*,
       count(DISTINCT order_id) AS total_orders, count(order_item_id) AS total_units_sold,
       coalesce(sum(sale_price::DECIMAL(38, 6)), 0)::DOUBLE AS total_revenue,
       coalesce(avg(sale_price), 0) AS avg_sale_price,
       coalesce(sum(gross_margin::DECIMAL(38, 6)), 0)::DOUBLE AS total_gross_margin,
       coalesce(avg(gross_margin_pct), 0) AS avg_gross_margin_pct,
       count(returned_at) AS total_returns, coalesce(avg(is_returned::INT), 0) AS return_rate,
       md5(product_id || '-' || epoch_us(run_time)) AS scd_id, run_time AS updated_at,
       run_time AS valid_from, NULL::TIMESTAMPTZ AS valid_to
FROM slv_products product
LEFT JOIN slv_order_items USING (product_id)
JOIN run_constants ON true
GROUP BY ALL
