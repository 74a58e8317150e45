SELECT product_distribution_center_id AS distribution_center_id, name AS distribution_center_name,
       product_category, count(*) AS units, count(sold_at) AS units_sold,
       avg(is_sold::INT) AS sell_through_rate,
       avg(days_in_inventory) FILTER (is_sold) AS avg_days_to_sell,
       avg(days_in_inventory) FILTER (NOT is_sold) AS avg_days_in_stock,
       max(days_in_inventory) FILTER (NOT is_sold) AS max_days_in_stock,
       coalesce(sum(cost::DECIMAL(38, 6)) FILTER (NOT is_sold), 0)::DOUBLE AS stock_cost
FROM slv_inventory_items
LEFT JOIN distribution_centers ON id = product_distribution_center_id
GROUP BY ALL
