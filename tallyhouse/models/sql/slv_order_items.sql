SELECT line.* REPLACE (lower(regexp_replace(status, padding, '', 'g')) AS status),
       product.name AS product_name, category, brand, department, retail_price,
       coalesce(unit.cost, product.cost) AS unit_cost,
       sale_price - unit_cost AS gross_margin,
       gross_margin / nullif(sale_price, 0) AS gross_margin_pct,
       returned_at IS NOT NULL AS is_returned
FROM brz_order_items line
LEFT JOIN products product ON product.id = line.product_id
LEFT JOIN inventory_items unit ON unit.id = line.inventory_item_id
JOIN run_constants ON true
